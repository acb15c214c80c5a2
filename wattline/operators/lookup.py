"""Lookups: sized broadcasts, validity-dated joins, country resolution, keyword tagging and
unit conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.text import normalize_text, strip_spaces

# Row bounds under which a lookup side is broadcast. Above them the join is left to a shuffle
# (sort-merge, with AQE splitting skewed partitions), so no unbounded table is ever broadcast.
REGISTER_BROADCAST_ROWS = 2_000_000
VOCABULARY_INLINE_TERMS = 50_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = REGISTER_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Broadcast hint only for a side proven to hold at most ``max_rows`` rows.

    ``small`` passes a bound the caller has already proven (for instance on the table a lookup
    was derived from), which saves the counting job."""
    if small is None:
        small = has_at_most(df, max_rows)
    return F.broadcast(df) if small else df


def computed_once(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A derived lookup to broadcast, computed here and now: its rows, if there are at most ``max_rows``, else ``df`` as it is. Counting it
    first (:func:`broadcast_if_small`) would run all that it is made from twice."""
    rows = df.limit(max_rows + 1).collect()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if len(rows) <= max_rows else df


def versions_at(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    row_key: list[str] | None = None,
    start: str = "valid_from",
    end: str = "valid_to",
    broadcast_rows: int = REGISTER_BROADCAST_ROWS,
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Validity-dated join: attach each version whose ``start <= at <= end`` (inclusive; a null
    end is open) on equal ``key``.

    With ``row_key`` (columns unique per fact row) only the version with the latest start is
    kept (ties broken on the other version columns, so the pick is deterministic); otherwise
    overlapping versions all match. Facts with no valid version drop out, or with ``how='left'``
    are kept with null version columns. The equality on ``key`` keeps this an equi-join with a
    residual range filter; a register small enough is broadcast, so the hot plant never lands in
    one join task.
    """
    v = versions.withColumnRenamed(key, "_vkey")
    cond = (F.col("_vkey") == F.col(key)) & (F.col(start) <= at) & (F.col(end).isNull() | (at <= F.col(end)))
    joined = facts.join(broadcast_if_small(v, broadcast_rows, small), cond, how).drop("_vkey")
    if row_key:
        others = [c for c in versions.columns if c not in (key, start)]
        w = Window.partitionBy(*row_key).orderBy(F.col(start).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others])
        joined = joined.withColumn("_vrank", F.row_number().over(w)).where("_vrank = 1").drop("_vrank")
    return joined


def country_iso3(labels: DataFrame, label_col: str, areas: DataFrame, out: str = "iso3",
                 matched: str | None = "matched", small: bool | None = None) -> DataFrame:
    """Resolve country labels to ISO alpha-3.

    Tried in order: the area whose ``long_name`` equals the label, then whose ``iso_alpha_2``
    equals it, then whose ``long_name`` equals the text before the label's first comma. Matching
    is exact (case and spaces count). A miss passes the label through with ``matched`` false.
    Work on distinct labels and join back: the areas table is a small fixed lookup.
    """
    by_name = areas.where(F.col("long_name").isNotNull()).groupBy(F.col("long_name").alias("_k")) \
        .agg(F.min("iso_alpha_3").alias("_iso"))
    by_a2 = areas.where(F.col("iso_alpha_2").isNotNull()).groupBy(F.col("iso_alpha_2").alias("_k")) \
        .agg(F.min("iso_alpha_3").alias("_iso"))
    lab = F.col(label_col)
    res = labels
    if small is None:
        small = has_at_most(areas, 100_000)
    for tag, table, key in (("n", by_name, lab), ("a", by_a2, lab),
                            ("c", by_name, F.substring_index(lab, ",", 1))):
        t = broadcast_if_small(table.select(F.col("_k").alias(f"_k{tag}"), F.col("_iso").alias(f"_iso{tag}"),
                                            F.lit(True).alias(f"_hit{tag}")), small=small)
        res = res.join(t, key == F.col(f"_k{tag}"), "left").drop(f"_k{tag}")
    iso = (F.when(F.col("_hitn"), F.col("_ison")).when(F.col("_hita"), F.col("_isoa"))
           .when(F.col("_hitc"), F.col("_isoc")).otherwise(lab))
    hit = F.coalesce(F.col("_hitn"), F.col("_hita"), F.col("_hitc"), F.lit(False))
    res = res.withColumn(out, iso)
    if matched:
        res = res.withColumn(matched, hit)
    return res.drop("_ison", "_isoa", "_isoc", "_hitn", "_hita", "_hitc")


def vocabulary_terms(vocabulary: DataFrame) -> DataFrame:
    """(dimension, code, ordinal, term): each member's normalised code, long name and keywords.

    The member ``None`` (not applicable) is never a candidate. Empty terms carry no information
    and are left out.
    """
    members = vocabulary.where(F.col("code") != "None")
    raw = F.concat(F.array(F.col("code"), F.col("long_name")), F.coalesce(F.col("keywords"), F.array().cast("array<string>")))
    terms = members.select("dimension", "code", "ordinal", F.explode(raw).alias("raw"))
    return terms.select("dimension", "code", "ordinal", normalize_text(F.col("raw")).alias("term")) \
        .where(F.col("term").isNotNull() & (F.length("term") > 0)).distinct()


def _tag_inline(texts: DataFrame, norm: Column, terms: DataFrame, dimension: str, rule: str, out: str) -> DataFrame:
    packed = terms.where(F.col("dimension") == dimension) \
        .agg(F.collect_list(F.struct("ordinal", "code", "term"))).scalar()
    with_terms = texts.withColumn("_terms", packed).withColumn("_norm", norm)
    hits = F.filter(
        F.transform("_terms", lambda t: F.struct(F.instr(F.col("_norm"), t["term"]).alias("pos"),
                                                 t["ordinal"].alias("ordinal"), t["code"].alias("code"))),
        lambda h: h["pos"] > 0,
    )
    if rule == "earliest":
        code = F.array_min(hits)["code"]
    else:
        code = F.array_max(F.transform(hits, lambda h: F.struct(h["ordinal"].alias("o"), h["code"].alias("code"))))["code"]
    return with_terms.withColumn(out, code).drop("_terms", "_norm")


def _tag_by_join(texts: DataFrame, norm: Column, terms: DataFrame, dimension: str, rule: str, out: str) -> DataFrame:
    """Exact tagging for a vocabulary too large to inline: every substring of the text up to the
    longest term length is an equi-join key against the terms, so no pair of text and term is
    ever enumerated."""
    dim_terms = terms.where(F.col("dimension") == dimension)
    max_len = dim_terms.agg(F.max(F.length("term"))).first()[0] or 0
    base = texts.withColumn("_norm", norm)
    keys = base.select("_norm").where(F.col("_norm").isNotNull()).distinct()
    starts = keys.select("_norm", F.explode(F.sequence(F.lit(1), F.greatest(F.length("_norm"), F.lit(1)))).alias("_p"))
    lengths = F.sequence(F.lit(1), F.greatest(F.least(F.lit(max_len), F.length("_norm") - F.col("_p") + 1), F.lit(1)))
    subs = starts.select("_norm", "_p", F.explode(lengths).alias("_l")) \
        .select("_norm", "_p", F.substring("_norm", F.col("_p"), F.col("_l")).alias("_sub"))
    hits = subs.join(dim_terms, subs["_sub"] == dim_terms["term"])
    if rule == "earliest":
        best = hits.groupBy("_norm").agg(F.min(F.struct("_p", "ordinal", "code"))["code"].alias(out))
    else:
        best = hits.groupBy("_norm").agg(F.max(F.struct("ordinal", "code"))["code"].alias(out))
    return base.join(best, "_norm", "left").drop("_norm")


def tag_texts(texts: DataFrame, text_col: str, vocabulary: DataFrame, dimensions, rule: str = "earliest",
              default: str | None = None, normalized: bool = False) -> DataFrame:
    """Tag each text with one member code per vocabulary dimension.

    ``rule='earliest'``: the member whose term occurs at the smallest position in the normalised
    text wins, ties to the lowest ordinal. ``rule='last'``: among matching members the one with
    the highest ordinal wins. Terms match anywhere, inside words too. ``default`` fills misses.

    Run this on distinct texts and join the result back. A vocabulary of bounded size is passed
    to every task once as an array (one scalar subquery); a larger one switches to an exact
    substring equi-join.
    """
    if rule not in ("earliest", "last"):
        raise ValueError("rule must be 'earliest' or 'last'")
    terms = vocabulary_terms(vocabulary)
    norm = F.col(text_col) if normalized else normalize_text(F.col(text_col))
    inline = has_at_most(terms, VOCABULARY_INLINE_TERMS)
    res = texts
    for dim in dimensions:
        fn = _tag_inline if inline else _tag_by_join
        res = fn(res, norm, terms, dim, rule, dim)
        if default is not None:
            res = res.withColumn(dim, F.coalesce(F.col(dim), F.lit(default)))
    return res


def unit_lookup(unit_factors: DataFrame) -> DataFrame:
    """(label_key, unit, factor) with labels compared case-insensitively, ignoring surrounding
    white space. Several labels may fold to one key only if they agree on unit and factor;
    ``conflicts`` counts keys that do not."""
    key = F.lower(strip_spaces(F.col("label")))
    return unit_factors.groupBy(key.alias("label_key")).agg(
        F.min("unit").alias("unit"), F.min("factor").alias("factor"),
        F.count_distinct("unit", "factor").alias("variants"),
    )


def agreed_units(unit_factors: DataFrame) -> DataFrame:
    """(label_key, unit, factor) of :func:`unit_lookup`; fails if two labels that fold to the same key disagree
    on unit or factor."""
    lookup = unit_lookup(unit_factors)
    if not lookup.where(F.col("variants") > 1).isEmpty():
        raise ValueError("unit labels that differ only in case or spacing map to different units")
    return lookup.drop("variants")


def convert_units(points: DataFrame, unit_col: str, value_col: str, unit_factors: DataFrame) -> DataFrame:
    """Replace ``unit_col`` by the standard unit code and scale ``value_col`` by its factor.

    Points whose unit label is unknown are dropped. Fails if two labels that fold to the same
    key disagree on unit or factor.
    """
    lookup = broadcast_if_small(agreed_units(unit_factors), 1_000_000)
    key = F.lower(strip_spaces(points[unit_col]))
    lk = lookup.select("label_key", F.col("unit").alias("_std_unit"), F.col("factor").alias("_factor"))
    joined = points.join(lk, key == F.col("label_key"), "inner")
    return joined.withColumn(value_col, F.col(value_col) * F.col("_factor")) \
        .withColumn(unit_col, F.col("_std_unit")).drop("label_key", "_std_unit", "_factor")


class UnmappedKeysError(ValueError):
    """A strict lookup found keys with no match."""


def enrich(df: DataFrame, dim: DataFrame, on, max_rows: int = REGISTER_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join; rows without a match keep nulls, duplicate lookup keys multiply rows."""
    return df.join(broadcast_if_small(dim, max_rows), on, "left")


def match(df: DataFrame, dim: DataFrame, on, max_rows: int = REGISTER_BROADCAST_ROWS) -> DataFrame:
    """Inner equi-join; unmatched rows vanish."""
    return df.join(broadcast_if_small(dim, max_rows), on, "inner")


def semi_anti(df: DataFrame, other: DataFrame, on, keep: bool = True) -> DataFrame:
    """Rows whose key is (``keep``) or is not in ``other``."""
    return df.join(other.select(*([on] if isinstance(on, str) else on)).distinct(), on, "left_semi" if keep else "left_anti")


def lookup_strict(df: DataFrame, dim: DataFrame, on: str, sample: int = 20) -> DataFrame:
    """Inner join that first raises :class:`UnmappedKeysError` listing up to ``sample`` unmapped
    keys; only that bounded sample reaches the driver."""
    missing = df.select(on).distinct().join(dim.select(on).distinct(), on, "left_anti").limit(sample).collect()
    if missing:
        raise UnmappedKeysError(f"unmapped {on}: " + ", ".join(repr(r[0]) for r in missing))
    return match(df, dim, on)


def split_matches(df: DataFrame, lookups: list[tuple[DataFrame, str, str]]):
    """Left-join each (dim, key, name) lookup with a match flag. Returns (matched, rejects):
    rows that matched every lookup, and (lookup, key value, rows) for each miss."""
    out = df
    flags = []
    for dim, key, name in lookups:
        flag = f"_hit_{name}"
        out = out.join(broadcast_if_small(dim.withColumn(flag, F.lit(True))), key, "left")
        flags.append((flag, key, name))
    ok = F.lit(True)
    for flag, _, _ in flags:
        ok = ok & F.col(flag).isNotNull()
    matched = out.where(ok).drop(*[f for f, _, _ in flags])
    misses = None
    for flag, key, name in flags:
        part = out.where(F.col(flag).isNull()).groupBy(F.col(key).cast("string").alias("value")) \
            .agg(F.count(F.lit(1)).alias("rows")).withColumn("lookup", F.lit(name))
        misses = part if misses is None else misses.unionByName(part)
    return matched, misses.select("lookup", "value", "rows")


def recode(df: DataFrame, column: str, mapping: dict, out: str | None = None, on_missing: str = "null",
           other: str = "Other") -> DataFrame:
    """Dictionary lookup through a map literal. A miss gives null (``null``), the input
    (``keep``) or ``other`` (``other``); ``error`` raises listing the unmapped values."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, F.col(column))
    target = out or column
    if on_missing == "error":
        bad = df.where(hit.isNull() & F.col(column).isNotNull()).select(column).distinct().limit(20).collect()
        if bad:
            raise UnmappedKeysError(f"unmapped {column}: " + ", ".join(repr(r[0]) for r in bad))
    fallback = {"null": F.lit(None).cast("string"), "keep": F.col(column), "other": F.lit(other),
                "error": F.lit(None).cast("string")}[on_missing]
    return df.withColumn(target, F.coalesce(hit, fallback))


def resolve_cascade(df: DataFrame, column: str, aliases: DataFrame, out: str = "code") -> DataFrame:
    """Resolve labels through a priority-ranked alias table ``(alias, code, priority)``: the
    lowest priority that matches wins, in one join on distinct labels."""
    labels = df.select(column).distinct()
    best = labels.join(broadcast_if_small(aliases), F.col(column) == F.col("alias")) \
        .groupBy(column).agg(F.min(F.struct("priority", "code"))["code"].alias(out))
    return df.join(best, column, "left")


def align_series(frames: dict, on) -> DataFrame:
    """Full outer alignment of several series on ``on``; each frame's value columns are prefixed
    with its name."""
    out = None
    for name, frame in frames.items():
        renamed = frame.select(*on, *[F.col(c).alias(f"{name}_{c}") for c in frame.columns if c not in on])
        out = renamed if out is None else out.join(renamed, on, "full")
    return out


def star_join(fact: DataFrame, roles: list[tuple[DataFrame, str, str, str]], how: str = "left") -> DataFrame:
    """Join a fact to its dimensions, one (dim, fact_key, dim_key, prefix) per role; the same
    dimension can serve several roles (origin and destination area). Dimension columns are
    prefixed with the role, and each dimension is broadcast when proven small."""
    out = fact
    for dim, fact_key, dim_key, prefix in roles:
        renamed = dim.select(*[F.col(c).alias(f"{prefix}_{c}") for c in dim.columns])
        out = out.join(broadcast_if_small(renamed), F.col(fact_key) == F.col(f"{prefix}_{dim_key}"), how)
    return out


def with_first_rule(rows: DataFrame, rules: DataFrame, on: list[str], priority: str = "priority") -> DataFrame:
    """``rows`` with the other columns of the first of ``rules`` that matches; without one they are null.

    A rule matches if each of its columns ``on`` is null or equals the row's; the smallest ``priority`` comes first, then the rule
    that names more, then the order of its own values. Rules meet distinct keys only, by equality: each key looks for
    itself with every choice of its columns left open."""
    others = [c for c in rules.columns if c not in (*on, priority)]
    keys = rows.select(*on).distinct()
    kinds = range(2 ** len(on))  # bit i: column i is named
    named = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(on)), F.lit(0))
    kept = lambda kind: F.struct(F.lit(kind).alias("_kind"), *(F.col(c).alias(f"_{c}") if kind >> i & 1 else F.lit(None).cast("string").alias(f"_{c}")
                                                               for i, c in enumerate(on)))
    asked = keys.withColumn("_ask", F.explode(F.array(*map(kept, kinds)))).select(*on, "_ask.*")
    offered = rules.select(F.struct(F.col(priority), (-F.bit_count(named)).alias("open"), *others).alias("_rule"), named.alias("_kind"),
                           *(F.col(c).alias(f"_{c}") for c in on))
    match = [F.col("a._kind") == F.col("o._kind"), *(F.col(f"a._{c}").eqNullSafe(F.col(f"o._{c}")) for c in on)]
    first = asked.alias("a").join(broadcast_if_small(offered, 100_000).alias("o"), match).groupBy(*on).agg(F.min("_rule").alias("_rule"))
    found = first.select(*(F.col(c).alias(f"_{c}") for c in on), *(F.col(f"_rule.{c}").alias(c) for c in others))
    return rows.join(broadcast_if_small(found), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on], "left").drop(*(f"_{c}" for c in on))
