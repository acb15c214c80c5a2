"""Field production: monthly kb/d against recomputation, and the load run twice."""

from tests.oracle import duck
from wattline.plans import manifest as MF
from wattline.plans import production as P
from wattline.sinks import tables as sinks


def test_monthly_kbd(spark, data_dir):
    expected = duck(data_dir).sql(f"""
        SELECT code, strftime(m, '%b%Y') AS period, sum(value) / 1000 / day(last_day(m)) AS kbd
        FROM (SELECT *, CAST(date_trunc('month', obs_date) AS DATE) AS m FROM ({MF.PARSE_LANDED_CSV_SQL}) p) x
        WHERE obs_date IS NOT NULL GROUP BY code, m HAVING count(value) > 0""").fetchall()
    got = {(r.source, r.period): r.value for r in P.field_production(spark, data_dir).collect()}
    assert len(got) == len(expected)
    for code, period, kbd in expected:
        assert abs(got[(code, period.upper())] - kbd) < 6e-4


def test_load_twice_changes_nothing(spark, data_dir, tmp_path):
    facts, ents, man = str(tmp_path / "facts"), str(tmp_path / "entities"), str(tmp_path / "manifest")
    first = P.run_field_production(spark, data_dir, facts, ents, man).count()
    assert first > 0
    v1 = sinks.read_current(spark, facts)
    second = P.run_field_production(spark, data_dir, facts, ents, man).count()
    assert second == 0
    v2 = sinks.read_current(spark, facts)
    assert v1.exceptAll(v2).count() == 0 and v2.exceptAll(v1).count() == 0
    assert sinks.committed_versions(spark, facts) == [1, 2]
    assert sinks.read_current(spark, ents).count() == sinks.read_current(spark, ents).select("code").distinct().count()


def test_field_production_matches_reference_sql(spark, data_dir):
    from tests.oracle import assert_same

    assert_same(P.field_production(spark, data_dir), duck(data_dir), P.FIELD_PRODUCTION_SQL)
