"""Sharding by jump consistent hashing, in built-in Spark expressions only.

A key starts in shard 0 and jumps ahead: from shard b it goes to floor((b + 1) / u), where u in
(0, 1) is drawn from a hash of the key and b, until it would leave the last shard. No table of shards is
kept, and with one shard more, 1/(n + 1) of the keys move, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

ROWS_PER_PART = 250_000  # rows that one task numbers
JUMPS = 96  # a key makes about ln(shards) jumps; more than this many never happen in practice


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, from 0. Null keys count as one key."""
    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + F.lit(1)) / F.lit(2.0**53)
        ahead = F.least(F.floor((at["next"] + 1) / draw), F.lit(1 << 40)).cast("long")
        return F.when(at["next"] >= shards, at).otherwise(F.struct(at["next"].alias("shard"), ahead.alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    jumps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(jumps, start, jump, lambda at: at["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a gapless number from 0 within the shard. Slots follow
    a hash of the key, so a repeated key takes several slots. Each shard is numbered in parts of
    bounded size; only their row counts meet. Columns of these names are replaced."""
    clean = rows.drop("shard", "slot")
    parts = max(1, clean.select(F.count("*")).first()[0] // (shards * ROWS_PER_PART))
    placed = clean.withColumn("shard", jump_shard(F.col(key), shards)).withColumn(
        "_part", F.pmod(F.xxhash64(F.lit("part"), *clean.columns), F.lit(parts)))
    sizes = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_part").orderBy(F.xxhash64(key), key)
    numbered = placed.withColumn("_place", F.row_number().over(within) - 1)
    return (numbered.join(offsets, ["shard", "_part"])
            .withColumn("slot", (F.col("_before") + F.col("_place")).cast("long"))
            .select(*clean.columns, "shard", "slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard of every document. Its key and the number of shards alone decide it, so a document
    keeps its shard when others come or go."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
