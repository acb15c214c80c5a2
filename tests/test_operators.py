"""Operators and functions on small rows built here, following the documented edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions import numbers as N
from wattline.functions import text as X
from wattline.functions import times as TM
from wattline.functions.metadata import pack_metadata, unpack_metadata
from wattline.operators import lookup as LK
from wattline.operators import relational as RL
from wattline.operators import reshape as RS
from wattline.operators.lookup import tag_texts, versions_at
from wattline.plans.readings import splice

D = dt.date


def test_group_sum_drops_null_keys_and_sums_nulls_to_zero(spark):
    df = spark.createDataFrame([(None, 5.0), ("Coal", None)], "fuel string, v double")
    assert [tuple(r) for r in RL.group_sum(df, ["fuel"], ["v"]).collect()] == [("Coal", 0.0)]


def test_collapse_counts_identical_rows_once(spark):
    df = spark.createDataFrame([("X", None, 5.0), ("X", None, 5.0), ("X", None, 7.0)], "k string, region string, v double")
    out = df.distinct().groupBy("k", "region").agg(F.sum("v").alias("v")).collect()
    assert [(r.k, r.region, r.v) for r in out] == [("X", None, 12.0)]


def test_weighted_mean(spark):
    df = spark.createDataFrame([("r", 20.0, 10.0), ("r", 40.0, 30.0)], "k string, p double, mw double")
    r = RL.weighted_mean(df, ["k"], "p", "mw").first()
    assert (r.p, r.mw) == (35.0, 40.0)


def test_to_kbd(spark):
    df = spark.createDataFrame([(29000.0, D(2020, 2, 1)), (29000.0, D(2021, 2, 1)), (31000.0, D(2021, 1, 1))],
                               "v double, d date")
    got = df.select(N.to_kbd(F.col("v"), F.col("d")).alias("bbl"), N.to_kbd(F.col("v"), F.col("d"), "m3", 2).alias("m3")).collect()
    assert [r.bbl for r in got[:2]] == [1.0, 1.036]
    assert got[2].m3 == 6.29


def test_split_quote_and_extract_number(spark):
    df = spark.createDataFrame([("71.25A",), ("12%",), ("x",)], "t string")
    q = df.select(N.split_quote(F.col("t")).alias("q"), N.extract_number(F.col("t"), percent=True).alias("n")).collect()
    assert (q[0].q.price, q[0].q.side) == (71.25, "Ask")
    assert q[1].n == 0.12 and q[2].n is None and q[2].q.price is None


def test_fiscal_months_and_slots(spark):
    df = spark.createDataFrame([(2020, 4), (2020, 1)], "fy int, m int")
    starts = [r[0] for r in df.select(TM.period_code(TM.fiscal_month_start(F.col("fy"), F.col("m")), F.lit("Monthly"))).collect()]
    assert starts == ["APR2020", "JAN2021"]
    assert df.select(TM.fiscal_year(F.lit(D(2021, 1, 15)))).first()[0] == 2020
    s = spark.createDataFrame([(D(2024, 1, 1), 48, 30, 1), (D(2024, 1, 1), 24, 60, 1)], "d date, slot int, m int, b int")
    got = [r[0] for r in s.select(F.when(F.col("m") == 30, TM.slot_start(F.col("d"), F.col("slot"), 30))
                                   .otherwise(TM.slot_start(F.col("d"), F.col("slot"), 60))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 1, 23, 0)]


def test_parse_time_cascade_and_two_digit_years(spark):
    df = spark.createDataFrame([("Monday, 03/01/99",), ("03/01/24",)], "t string")
    got = [r[0] for r in df.select(TM.parse_time(F.col("t"), ["dd/MM/yy"])).collect()]
    assert got == [dt.datetime(1999, 1, 3), dt.datetime(2024, 1, 3)]


def test_tagging_rules(spark):
    vocab = spark.createDataFrame([("product", "GAS", "Natural gas", ["gas"], 1), ("product", "OIL", "Oil products", ["oil"], 2),
                                   ("product", "None", "Not applicable", [], 0)],
                                  "dimension string, code string, long_name string, keywords array<string>, ordinal int")
    texts = spark.createDataFrame([("gas and oil",), ("oil and gas",), ("coal",)], "t string")
    first = {r.t: r.product for r in tag_texts(texts, "t", vocab, ["product"], "earliest").collect()}
    last = {r.t: r.product for r in tag_texts(texts, "t", vocab, ["product"], "last", default="None").collect()}
    assert first == {"gas and oil": "GAS", "oil and gas": "OIL", "coal": None}
    assert last == {"gas and oil": "OIL", "oil and gas": "OIL", "coal": "None"}


def test_tagging_large_vocabulary_path_agrees(spark, monkeypatch):
    vocab = spark.createDataFrame([("product", "GAS", "Natural gas", ["gas"], 1), ("product", "OIL", "Oil products", ["oil"], 2)],
                                  "dimension string, code string, long_name string, keywords array<string>, ordinal int")
    texts = spark.createDataFrame([("gas and oil",), ("oil and gas",), ("coal",), (None,)], "t string")
    inline = sorted(tag_texts(texts, "t", vocab, ["product"], "earliest").collect(), key=str)
    monkeypatch.setattr(LK, "VOCABULARY_INLINE_TERMS", 0)
    joined = sorted(tag_texts(texts, "t", vocab, ["product"], "earliest").collect(), key=str)
    assert inline == joined


def test_validity_join_bounds(spark):
    facts = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 31)), (1, D(2024, 2, 1))], "id long, d date")
    versions = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 31), "a")], "id long, valid_from date, valid_to date, attr string")
    got = sorted(r.d for r in versions_at(facts, versions, "id", F.col("d")).collect())
    assert got == [D(2024, 1, 1), D(2024, 1, 31)]


def test_splice(spark):
    weeks = lambda r: spark.createDataFrame([(w,) for w in r], "w int")
    got = sorted((r.w, r.origin) for r in splice(weeks(range(1, 6)), weeks(range(4, 7)), "w").collect())
    assert got == [(1, "history"), (2, "history"), (3, "history"), (4, "current"), (5, "current"), (6, "current")]
    assert splice(weeks(range(1, 3)), weeks([]), "w").count() == 2


def test_drop_zero_series_rule(spark):
    df = spark.createDataFrame([("s1", 0.0), ("s1", 0.0), ("s2", 0.0), ("s2", 1.0), ("s3", 0.0), ("s3", None)], "s string, v double")
    from pyspark.sql import Window
    all_zero = F.bool_and(F.coalesce(F.col("v") == 0, F.lit(False))).over(Window.partitionBy("s"))
    kept = {r.s for r in df.withColumn("z", all_zero).where(~F.col("z")).collect()}
    assert kept == {"s2", "s3"}


def test_reshapes(spark):
    wide = spark.createDataFrame([(D(2024, 1, 1), 1.0, None, 3)], "d date, crude_kbd double, gas_kt double, n int")
    assert RS.melt(wide, ["d"], ["crude_kbd", "gas_kt", "n"]).count() == 3
    assert RS.stack_values(wide, ["d"], ["crude_kbd", "gas_kt"]).count() == 1
    split = RS.melt_split(wide, ["d"], ["crude_kbd", "gas_kt"], r"^([a-z]+)_([a-z]+)$", ["product", "unit"]).collect()
    assert {(r.product, r.unit) for r in split} == {("crude", "kbd"), ("gas", "kt")}
    z = spark.createDataFrame([(1, ["a", "b"], [1, 2])], "id int, k array<string>, v array<int>")
    assert [(r.pos, r.k, r.v) for r in RS.zip_arrays(z, ["k", "v"], keep=["id"]).collect()] == [(0, "a", 1), (1, "b", 2)]
    m = spark.createDataFrame([(1, '{"2020": 1.5, "2021": null}', '{"1Q2020": 2}')], "id int, a string, q string")
    rows = {(r.frequency, r.period, r.value) for r in RS.explode_period_maps(m, ["id"], {"A": "a", "Q": "q"}).collect()}
    assert rows == {("A", "2020", 1.5), ("A", "2021", None), ("Q", "1Q2020", 2.0)}
    long = spark.createDataFrame([(1, "x", 2.0), (1, "y", 3.0), (1, "x", 1.0)], "t int, s string, v double")
    p = RS.pivot_series(long, ["t"], "s", ["x", "y", "z"], "v").first()
    assert (p.x, p.y, p.z) == (3.0, 3.0, None)


def test_relational_helpers(spark):
    df = spark.createDataFrame([("Total", 1.0), ("North", 2.0), ("YTD", 3.0), (None, 4.0)], "label string, v double")
    assert {r.label for r in RL.drop_totals(df, "label").collect()} == {"North", None}
    ruled = RL.derive_attributes(df, "kind", [(F.col("v") > 1, "big"), (F.col("v") > 2, "bigger")], "small")
    assert [r.kind for r in ruled.orderBy("v").collect()] == ["small", "big", "bigger", "bigger"]
    flows = spark.createDataFrame([(-5.0, "x"), (5.0, "Own use")], "v double, flow string")
    assert [(r.metric, r.v) for r in RL.signed_flows(flows, "v", "flow").collect()] == [("Demand", 5.0), ("Generation", -5.0)]
    clamp = spark.createDataFrame([(-1.0, "HYDRO"), (-1.0, "WIND")], "v double, product string")
    assert [r.v for r in RL.clamp_negative(clamp, "v", "product").collect()] == [-1.0, 0.0]
    seq = spark.createDataFrame([("d", 3), ("d", 1), ("e", 2)], "day string, t int")
    assert sorted((r.day, r.t, r.seq) for r in RL.sequence_in_group(seq, ["day"], [F.col("t")]).collect()) == [
        ("d", 1, 1), ("d", 3, 2), ("e", 2, 1)]
    assert RL.latest_n(seq, [F.col("t").desc()], 1, ["day"]).count() == 2
    months = RL.dates_by_position(seq, ["day"], [F.col("t")], F.lit(D(2024, 1, 1)))
    assert sorted(r.month for r in months.where("day = 'd'").collect()) == [D(2024, 1, 1), D(2024, 2, 1)]
    u = RL.union_all([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2, "x")], "a int, b string")])
    assert u.count() == 2 and "b" in u.columns


def test_lookups(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert [r.k2 for r in LK.recode(df, "k", {"a": "A"}, out="k2", on_missing="other").collect()] == ["A", "Other", "Other"]
    assert [r.k2 for r in LK.recode(df, "k", {"a": "A"}, out="k2", on_missing="keep").collect()] == ["A", "b", None]
    with pytest.raises(LK.UnmappedKeysError):
        LK.recode(df, "k", {"a": "A"}, on_missing="error")
    dim = spark.createDataFrame([("a", 1)], "k string, n int")
    with pytest.raises(LK.UnmappedKeysError):
        LK.lookup_strict(df.where("k is not null"), dim, "k")
    matched, rejects = LK.split_matches(df, [(dim, "k", "dim")])
    assert matched.count() == 1 and rejects.agg(F.sum("rows")).first()[0] == 2
    aliases = spark.createDataFrame([("b", "B2", 2), ("b", "B1", 1)], "alias string, code string, priority int")
    assert {r.k: r.code for r in LK.resolve_cascade(df, "k", aliases).collect()}["b"] == "B1"


def test_text_helpers(spark):
    df = spark.createDataFrame([("  -dan-field ",), ("7",)], "t string")
    assert df.select(X.clean_label(F.col("t"), "title")).first()[0] == "Dan-Field"
    assert [r[0] for r in df.select(X.pad_code(F.col("t"), 3)).collect()][1] == "007"
    meta = spark.createDataFrame([("x", None)], "a string, b string").select(pack_metadata(["a", "b"]).alias("m"))
    assert meta.first().m == '{"a":"x"}'
    assert meta.select(*unpack_metadata(F.col("m"), ["a", "b"]).values()).first()[1] == "None"
