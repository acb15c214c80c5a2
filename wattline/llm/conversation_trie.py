"""The trie of conversation openings: which conversations share their first turns, and what sharing saves.

Every opening gets a digest. Most openings belong to one conversation, and need not be compared with
any other: a count-min sketch of all digests, kept as one bit a cell (counted once, or more often), proves it
for most of them. Below an opening that is proved single, the rest of its conversation is a plain chain of
nodes and is returned as it stands. Only openings that may be shared are shuffled and grouped, exactly.

The figures of a node's whole subtree are sums over the conversations through it. A node belongs to its smallest
conversation, which then also owns all nodes of its own further down; so each node, and each leaf, is
counted in one conversation only, and no level of the trie waits for another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattline.llm.steps import stored

CELLS = (1 << 20, 1 << 27)  # least and most cells in each of the sketch's two rows: at most 32 MB of bits
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
ENDS = 10_000  # conversation ids joined into one string before a node's ids are hashed in order


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each opening of each conversation, the empty one included: ``depth``, digest (``p1``,
    ``p2``) and that of the opening before (``q1``, ``q2``), ``turns`` of the conversation, characters
    ``rest`` from this turn on. Texts are hashed before anything is shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(text, F.lit(1), role).alias("h2"),
                        F.char_length(text).cast("long").alias("size"))
    inside = Window.partitionBy("conv_id")
    order = inside.orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    own = {"x1": F.xxhash64("depth", "h1", "h2"), "x2": F.xxhash64("h2", "depth", "h1")}
    chained = placed.withColumns(own).withColumns({
        "p1": F.bit_xor("x1").over(until), "p2": F.bit_xor("x2").over(until),
        "turns": F.count("*").over(inside), "rest": F.sum("size").over(inside) - F.sum("size").over(until) + F.col("size")})
    paths = chained.select("conv_id", "depth", "p1", "p2", F.col("p1").bitwiseXOR(F.col("x1")).alias("q1"),
                           F.col("p2").bitwiseXOR(F.col("x2")).alias("q2"), "turns", "rest")
    zero = F.lit(0).cast("long")
    starts = rows.select("conv_id", "size", F.lit(1).alias("n")).unionAll(conversations.select("conv_id", zero, F.lit(0)))
    roots = starts.groupBy("conv_id").agg(F.sum("n").alias("turns"), F.sum("size").alias("rest"))
    return paths.unionByName(roots.select("conv_id", *(zero.alias(c) for c in ("depth", "p1", "p2", "q1", "q2")), "turns", "rest"))


class _Sketch:
    """Bits of the cells that more than one digest fell into, for both rows of the count-min sketch."""

    def __init__(self, paths: DataFrame, cells: int):
        self.cells, self.bits = cells, np.zeros(2 * cells // 8, np.uint8)
        places = F.array(F.pmod("p1", F.lit(cells)) + 1, F.pmod("p2", F.lit(cells)) + cells + 1)  # Spark's bitmaps count from 1
        often = paths.where("depth > 0").select(F.explode(places).alias("cell")).groupBy("cell").count().where("count > 1")
        maps = often.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
        for row in maps.toLocalIterator():
            at = (row["bucket"] - 1) * BITMAP // 8
            part = np.frombuffer(row["bits"], np.uint8)
            self.bits[at:at + len(part)] |= part

    def single(self, p1: pd.Series, p2: pd.Series) -> np.ndarray:
        """Whether the estimate proves that only one conversation has the opening."""
        held = np.ones(len(p1), bool)
        for row, p in enumerate((p1, p2)):
            cell = p.to_numpy() % self.cells + row * self.cells
            held &= self.bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
        return ~held


def _ends(rows: DataFrame) -> DataFrame:
    """``p1``, ``p2`` and ``ends_sha256`` of the ids of the conversations that end at a node, ascending. Ids are joined
    in ranges first, so a node where very many conversations end passes as few long strings, one at a time."""
    parts = (rows.groupBy("p1", "p2", F.floor(F.col("conv_id") / ENDS).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        from hashlib import sha256

        node, ids = None, None
        for pdf in batches:
            done = []
            for p1, p2, text in zip(pdf["p1"], pdf["p2"], pdf["ids"]):
                if (p1, p2) != node:
                    if node:
                        done.append((*node, ids.hexdigest()))
                    node, ids = (p1, p2), sha256(text.encode())
                else:
                    ids.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=["p1", "p2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, ids.hexdigest())], columns=["p1", "p2", "ends_sha256"])

    return parts.repartition("p1", "p2").sortWithinPartitions("p1", "p2", "part").mapInPandas(digest, "p1 long, p2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = CELLS[1]) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), from the empty one on: ``conv_id``, the smallest conversation that opens so, ``depth`` in
    turns, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of its subtree, ``saved_tokens`` (characters that
    the subtree's nodes need not repeat) and ``ends_sha256`` of the ids that end there.

    ``conversations`` (``conv_id``) may add some without turns. Turns without a number come first; those
    that share one follow a hash of role and text. Null roles and texts are empty; rows without
    ``conv_id`` belong to no conversation and are left out. Openings are equal if their 128-bit digests are. With
    more openings than ``most_cells`` can tell apart, more are grouped; the result is the same."""
    turns = turns.where("conv_id is not null")
    known = turns if conversations is None else conversations.where("conv_id is not null")
    paths = stored(_paths(turns, known))
    size, first = paths.agg(F.count("*"), F.min("conv_id")).first()
    cells = min(most_cells, max(CELLS[0], 1 << (8 * size).bit_length()))
    sketch = paths.sparkSession.sparkContext.broadcast(_Sketch(paths, cells))

    @F.pandas_udf("boolean")
    def single(p1: pd.Series, p2: pd.Series) -> pd.Series:
        return pd.Series(sketch.value.single(p1, p2))

    marked = paths.withColumn("chain", F.when(F.col("depth") > 1, single("q1", "q2")).otherwise(F.lit(False)))
    number = lambda value: F.lit(value).cast("long")
    nothing = F.sha2(F.lit(""), 256)
    chains = marked.where("chain").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), number(1).alias("n_convs"),
        (F.col("depth") < F.col("turns")).cast("long").alias("n_children"), number(1).alias("n_leaves"), number(0).alias("saved_tokens"),
        F.when(F.col("depth") == F.col("turns"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))

    rows = marked.where("not chain").drop("chain", "q1", "q2")
    shared = (rows.where("depth > 0").groupBy("p1", "p2").agg(F.min("conv_id").alias("owner"), F.max("turns").alias("deepest"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    owned = rows.where("depth > 0").join(shared, ["p1", "p2"], "left").select(
        *rows.columns, F.coalesce("owner", "conv_id").alias("owner"), F.coalesce("deepest", "turns").alias("deepest"))
    owned = owned.unionByName(rows.where("depth = 0").withColumns({"owner": number(first), "deepest": number(-1)}))

    inside = Window.partitionBy("conv_id")
    mine = (F.col("owner") == F.col("conv_id")) & (F.col("depth") > 0)
    joined = owned.withColumns({
        "since": F.min(F.when(mine, F.col("depth"))).over(inside),  # where the conversation's own nodes begin
        "own_rest": F.max(F.when(mine, F.col("rest"))).over(inside),
        "parent": F.lag("owner").over(inside.orderBy("depth")),
        # a conversation without a row for its last turn here ends in a chain, so its last node is a leaf
        "leaf": (F.max("depth").over(inside) < F.col("turns"))
                | F.max(mine & (F.col("depth") == F.col("turns")) & (F.col("deepest") == F.col("depth"))).over(inside)})
    saved = F.col("rest") - F.when(F.col("since") <= F.col("depth"), F.col("rest")).otherwise(F.coalesce("own_rest", number(0)))
    child = (F.col("since") <= F.col("depth") + 1) & (F.col("turns") > F.col("depth"))
    nodes = joined.groupBy("p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if(child).alias("n_children"), F.greatest(F.count_if("leaf"), F.lit(1)).alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    ended = nodes.join(_ends(rows.where("depth = turns")), ["p1", "p2"], "left")
    return ended.select(*chains.columns[:-1], F.coalesce("ends_sha256", nothing).alias("ends_sha256")).unionByName(chains)
