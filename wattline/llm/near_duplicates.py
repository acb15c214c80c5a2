"""Near-duplicate groups by HyperMinHash sketches.

Every text becomes its set of hashed word shingles. A sketch keeps one register per bucket of
hashes: the number of leading zeros of the bucket's smallest hash and the mantissa bits behind them.
Bands of registers bring similar texts together; a Jaccard estimate corrected for chance collisions
drops most false candidates; the rest is confirmed on the full sets.

Texts with equal sets are merged first, so copies never meet in pairs. In a band's bucket, each text
is first compared with one hub only. Pairs within a bucket are looked at only where that leaves
several groups, and only across these.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.graph import connected_components
from wattline.llm.steps import stored
from wattline.llm.words import shingle_set
from wattline.sources.tables import read_table

REGISTERS = 128
BAND_ROWS = 4  # 32 bands: a pair at similarity 0.8 is missed once in twenty million times
MANTISSA_BITS = 9
CELL_ROWS = 4000  # texts of one bucket that a task compares at a time
SMALL_BUCKET = 200  # buckets of at most so many texts are compared many at a time
TEXTS = 1000  # texts whose shingle sets a task holds at a time
LOT_ROWS = 20_000  # texts in such a lot of small buckets, about
BROADCAST_NODES = 250_000  # of three numbers each, some 16 MB in a hash table


@cache
def _stand_ins() -> np.ndarray:
    """For each register, all registers in a fixed random order: the first filled one fills it."""
    shuffled = np.random.RandomState(7)
    return np.stack([np.r_[i, shuffled.permutation(REGISTERS)] for i in range(REGISTERS)])


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of 64-bit hashes. Registers without a hash take over
    another's, so that small sets can be compared too."""
    bits = np.uint64(REGISTERS.bit_length() - 1)
    filled, first = np.unique(hashes >> (np.uint64(64) - bits), return_index=True)
    least = hashes[first] << bits  # hashes are sorted, so a bucket's first is its smallest
    exponent = np.frexp(least.astype(np.float64))[1]
    mantissa = np.floor(np.ldexp(np.frexp(least.astype(np.float64))[0], MANTISSA_BITS + 1)).astype(np.int64)
    values = np.full(REGISTERS, -1, np.int64)
    values[filled.astype(np.int64)] = ((64 - exponent) << MANTISSA_BITS) + (mantissa & ((1 << MANTISSA_BITS) - 1))
    orders = _stand_ins()
    return values[orders[np.arange(REGISTERS), np.argmax(values[orders] >= 0, axis=1)]].astype("<i2")


def chance_agreement(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Probability that registers of two disjoint sets are equal: both minima have the same number
    of leading zeros and, given that, the same mantissa."""
    level = 0.5 ** np.arange(0, 40)
    a, b = (np.maximum(1, np.asarray(s, float)[..., None] / REGISTERS) for s in (size_a, size_b))
    reach = lambda n: np.exp(-n * level / 2) - np.exp(-n * level)
    return (reach(a) * reach(b)).sum(-1) / 2**MANTISSA_BITS


def estimated_similarity(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for chance collisions."""
    chance = chance_agreement(size_a, size_b)
    return (equal - chance) / (1 - chance)


def may_reach(equal, size_a, size_b, similarity: float) -> np.ndarray:
    """Whether a pair may be as similar as asked: its sizes allow it, and its estimate isn't five
    standard errors below. Sets smaller than the sketch carry less evidence and get more room."""
    evidence = np.minimum(REGISTERS, np.minimum(size_a, size_b))
    slack = 5 * np.sqrt(similarity * (1 - similarity) / evidence)
    sizes = np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b) - 1e-9
    return sizes & (estimated_similarity(equal, size_a, size_b) >= similarity - slack)


def sketch(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key``, ``seen`` (a hash of the text), ``size`` of the shingle set, ``node`` (a 64-bit hash of
    the set; null for an empty one) and ``registers`` of every text."""
    def run(batches):
        for pdf in _slices(batches):
            sets = [shingle_set(t, words) for t in pdf["text"]]
            yield pd.DataFrame({
                "key": pdf["key"], "seen": pdf["seen"], "size": [len(s) for s in sets],
                "node": pd.array([_node(s) if len(s) else None for s in sets], "Int64"),
                "registers": [registers(s).tobytes() if len(s) else None for s in sets]})

    kind = dict(documents.dtypes)[key]
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("seen")).mapInPandas(
        run, f"key {kind}, seen long, size long, node long, registers binary")


def _slices(batches):
    for pdf in batches:
        for start in range(0, len(pdf), TEXTS):
            yield pdf.iloc[start:start + TEXTS]


def _node(hashes: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def _sets(asked: DataFrame, nodes: DataFrame, documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``node`` and full shingle ``set`` of the nodes in ``asked`` only, made anew from the text of one document per node,
    which is found by its key and text hash."""
    asked = stored(asked.join(nodes, "node").select(F.col("key").alias("_key"), F.col("seen").alias("_seen"), "node"))
    if asked.count() <= BROADCAST_NODES:
        asked = F.broadcast(asked)
    source = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_seen"))

    def shingles(batches):
        for pdf in _slices(batches):
            yield pd.DataFrame({"node": pdf["node"], "set": [shingle_set(t, words).view(np.int64) for t in pdf["_text"]]})

    same = source["_key"].eqNullSafe(asked["_key"]) & (source["_seen"] == asked["_seen"])
    return stored(source.join(asked, same).select("node", "_text").mapInPandas(shingles, "node long, set array<long>").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are as similar as asked."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _bands(node_registers: Column) -> Column:
    """A hash for each band of its number and its registers."""
    width = 2 * BAND_ROWS
    return F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_ROWS - 1)),
                       lambda i: F.xxhash64(i, F.substring(node_registers, i * width + 1, F.lit(width))))


def _members(documents: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """``key``, ``seen`` (a hash of the text), ``size`` of the shingle set and ``group`` of every text; texts without words have none."""
    sketches = stored(sketch(documents, key, text, words))
    nodes = stored(sketches.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.coalesce(F.min_by("seen", "key"), F.first("seen")).alias("seen"),
        F.first("size").alias("size"), F.first("registers").alias("registers")))
    banded = nodes.select("node", F.posexplode(_bands(F.col("registers"))).alias("number", "band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    met = stored(banded.join(buckets, "band"))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        equal = np.array([np.mean(np.frombuffer(x, "<i2") == np.frombuffer(y, "<i2")) for x, y in zip(a, b)])
        return pd.Series(may_reach(equal, size_a.to_numpy(), size_b.to_numpy(), percent / 100))

    side = lambda n: nodes.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("registers").alias(f"registers_{n}"))
    stars = met.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stored(stars.join(side("a"), "a").join(side("b"), "b").where(similar("registers_a", "registers_b", "size_a", "size_b")).select("a", "b"))
    sets = lambda asked: _sets(asked.distinct(), nodes.select("node", "key", "seen"), documents, key, text, words)
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node"))
    groups = connected_components(_confirmed(stars, sets(ends(stars)), percent))
    # A node's link to its group's smallest one stands for all links within the group.
    joined = lambda links: connected_components(links.unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    nearest = stored(_across(met, nodes, groups, percent / 100, True).select(F.col("node").alias("a"), F.col("partner").alias("b")).distinct())
    if not nearest.isEmpty():  # most texts join by their nearest partner
        groups = joined(_confirmed(nearest, sets(ends(nearest)), percent))
    open_nodes = stored(_across(met, nodes, groups, percent / 100, False))
    if not open_nodes.isEmpty():  # the rest are compared with all
        groups = joined(_links_in_buckets(open_nodes, sets(open_nodes.select("node")), percent))
    return sketches.join(groups, "node", "left").select("key", "seen", "size", F.coalesce("component", "node").alias("group"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` (smallest key reachable over
    links of at least ``percent`` similarity) and ``kept`` (whether that is its own). Texts without words
    link with nothing. A null key is larger than any other; a group of null keys only is kept."""
    member = _members(documents, key, text, words, percent)
    least = member.where("group is not null").groupBy("group").agg(F.min("key").alias("least"))
    found = member.join(least, "group", "left").withColumn("component_id", F.when(F.col("group").isNull(), F.col("key")).otherwise(F.col("least")))
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id",
                        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest ``key`` (null keys last), and of several
    texts under that key the one with the smallest hash. Texts without words all stay."""
    member = stored(_members(documents, key, text, words, percent))
    first = F.min(F.struct(F.col("key").isNull(), "key", "seen")).alias("first")
    chosen = member.where("group is not null").groupBy("group").agg(first).select("first.key", "first.seen", F.lit(True).alias("_one"))
    chosen = chosen.unionAll(member.where("group is null").select("key", "seen", F.lit(False)).distinct())
    same = F.col(key).eqNullSafe(F.col("_key")) & F.xxhash64(text).eqNullSafe(F.col("_seen"))
    kept = documents.join(chosen.withColumnsRenamed({"key": "_key", "seen": "_seen"}), same)
    if not member.groupBy("key", "seen").count().where("count > 1").isEmpty():  # rows that repeat both key and text
        kept = kept.withColumn("_copy", F.row_number().over(Window.partitionBy("_key", "_seen").orderBy("_one"))).where("_copy = 1 or not _one")
    return kept.select(*documents.columns)


def _across(met: DataFrame, nodes: DataFrame, groups: DataFrame, similarity: float, nearest_only: bool) -> DataFrame:
    """Nodes that share a band with one of another group and may be as similar as asked: ``node``, its ``group``, the ``lot``,
    ``cell`` and ``band`` where they meet, and the likeliest ``partner`` of each node outside a bucket's main group. With
    ``nearest_only`` just these nodes are given, else both sides of each pair, in the first band that it shares: as many rows as
    nodes in buckets, never as pairs.

    A large bucket is dealt out in cells: the members of its hub's group to one cell each, all others to every cell. Small
    buckets go to Python in lots."""
    grouped = met.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    hubs = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    cells = F.ceil(F.col("members") / CELL_ROWS).cast("int")
    own = F.array(F.pmod(F.xxhash64("node"), cells).cast("int"))
    lots = F.lit(1 + met.count() // LOT_ROWS)
    lot = F.when(F.col("members") > SMALL_BUCKET, F.col("band")).otherwise(F.pmod("band", lots))
    rows = (grouped.join(mixed.select("band"), "band").join(hubs, "hub", "left").withColumn("lot", lot)
            .withColumn("cell", F.explode(F.when(F.col("group") == F.col("hub_group"), own).otherwise(F.sequence(F.lit(0), cells - 1))))
            .join(nodes.select("node", "size", "registers"), "node")
            .select("lot", "cell", "band", "number", "node", "group", "size", "registers"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("band", ignore_index=True)
        number, node, group, size = (pdf[c].to_numpy() for c in ("number", "node", "group", "size"))
        sketches = np.frombuffer(b"".join(pdf["registers"]), "<i2").reshape(-1, REGISTERS)
        partner = np.full(len(pdf), -1)
        for bucket in _buckets(pdf["band"].to_numpy()):
            _partners_in_bucket(number[bucket.start], group[bucket], size[bucket], sketches[bucket], similarity, nearest_only, partner[bucket], bucket.start)
        found = np.flatnonzero(partner >= 0)
        return pdf.loc[found, ["lot", "cell", "band", "node", "group"]].assign(partner=node[partner[found]])

    return rows.groupBy("lot", "cell").applyInPandas(compare, "lot long, cell int, band long, node long, group long, partner long")


def _buckets(band: np.ndarray) -> list[slice]:
    """Where each bucket lies in rows sorted by band."""
    ends = [0, *(np.flatnonzero(np.diff(band)) + 1).tolist(), len(band)]
    return [slice(start, end) for start, end in zip(ends, ends[1:])]


def _main_group(group: np.ndarray):
    names, count = np.unique(group, return_counts=True)
    return names[np.argmax(count)]


def _partners_in_bucket(number: int, group: np.ndarray, size: np.ndarray, sketches: np.ndarray, similarity: float, nearest_only: bool,
                        partner: np.ndarray, start: int) -> None:
    """Fill in the ``partner`` of each row of one bucket of the band ``number``, which begins at row ``start``; see :func:`_across`."""
    main = _main_group(group)
    for i in np.flatnonzero(group != main):
        other = np.flatnonzero(group != group[i])
        equal = sketches[other] == sketches[i]
        share = equal.mean(axis=1)
        near = may_reach(share, size[other], np.full(len(other), size[i]), similarity)
        if not nearest_only:  # a pair is looked at in the first band that it shares
            near[near] = equal[near].reshape(-1, REGISTERS // BAND_ROWS, BAND_ROWS).all(axis=2).argmax(axis=1) == number
        if near.any():
            partner[i] = start + other[np.argmax(np.where(near, share, -1))]
            if not nearest_only:
                partner[other[near]] = start + i


def _links_in_buckets(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the groups that meet in a bucket, by the full sets: for each node outside its main group one link to every
    other group that it has any with."""
    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, found = pdf.sort_values("band", ignore_index=True), []
        for bucket in _buckets(pdf["band"].to_numpy()):
            node, group, own = (pdf[c].to_numpy()[bucket] for c in ("node", "group", "set"))
            size = np.array([len(s) for s in own])
            owner, hashes, main = np.repeat(np.arange(len(own)), size), np.concatenate(own), _main_group(group)
            for i in np.flatnonzero(group != main):
                mine = np.sort(own[i])
                place = np.minimum(np.searchsorted(mine, hashes), len(mine) - 1)
                shared = np.bincount(owner[mine[place] == hashes], minlength=len(own))
                alike = np.flatnonzero((100 * shared >= percent * (size + size[i] - shared)) & (group != group[i]))
                found += [(node[i], node[j]) for j in alike[np.unique(group[alike], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return met.join(sets, "node").groupBy("lot", "cell").applyInPandas(link, "a long, b long").distinct()


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, at least 85 % in common."""
    return near_duplicate_groups(read_table(spark, root, "documents"), words=3, percent=85)
