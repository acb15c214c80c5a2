"""Streaming loads of landed plant readings.

All state lives in the target tables and the stream checkpoint. ``foreachBatch`` runs at least
once, so every write here is idempotent per batch:

* appends go to a ``batch_id=N`` partition written with dynamic partition overwrite, so a retried
  batch replaces its own rows;
* keyed targets recompute only the partitions a batch touches, from the stored rows plus the
  batch, and overwrite those partitions; recomputing twice gives the same rows.

No event-time watermark is used: re-fetched days arrive months late and must still land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.numbers import nan_to_null
from wattline.operators import quality as Q
from wattline.operators import vintages as V
from wattline.operators.lookup import broadcast_if_small
from wattline.schemas import PLANT_READINGS
from wattline.sinks import tables as sinks

READING_COLUMNS = [f.name for f in PLANT_READINGS.fields]


def readings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed reading files (Parquet) arriving in ``folder``. A source file is always
    read whole within one micro-batch."""
    reader = spark.readStream.schema(PLANT_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = sinks._fs(spark, path)
    return fs.exists(p)


def _write_batch(df: DataFrame, table: str, batch_id: int, partitions=()) -> None:
    sinks.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), table, [*partitions, "batch_id"])


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- drop folder --------------------------------------------------------------------------------

def drop_folder_batch(plants: DataFrame, clean_table: str, quarantine_table: str):
    """foreachBatch function: validate each landed file of the batch alone; rows of passed files
    go to the clean table, rows of quarantined files to the quarantine table."""
    known = plants.select("plant_id").distinct()

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("mw", nan_to_null(F.col("mw"))).persist()
        verdicts = Q.file_verdicts(batch, known).select("file_path", "verdict")
        tagged = rows.join(broadcast_if_small(verdicts), "file_path").persist()
        _write_batch(tagged.where(F.col("verdict") == "passed").select(*READING_COLUMNS), clean_table, batch_id)
        _write_batch(tagged.where(F.col("verdict") == "quarantined").select(*READING_COLUMNS), quarantine_table, batch_id)
        tagged.unpersist()
        rows.unpersist()

    return run


def start_drop_folder(stream: DataFrame, plants: DataFrame, clean_table: str, quarantine_table: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Consume landed reading files, append rows of valid files once, quarantine bad files."""
    return _start(stream, drop_folder_batch(plants, clean_table, quarantine_table), checkpoint, available_now)


def read_appended(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Rows of a batch-keyed append table without the batch and date columns. With ``schema``, a table
    to which no batch has added a row yet reads as empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table).drop("batch_id", "reading_date")


# --- keyed latest-vintage target ----------------------------------------------------------------

def _touched(target: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    return target.join(broadcast_if_small(keys), column, "left_semi")


def upsert_latest_batch(target_table: str):
    """foreachBatch function: merge a batch of readings into a target holding the latest vintage
    per (plant, time), partitioned by local reading date. Only the dates in the batch are read,
    recomputed and overwritten, so a replayed or reordered batch leaves the same table."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = batch.select(*READING_COLUMNS).withColumn("reading_date", F.to_date("reading_ts"))
        dates = incoming.select("reading_date").distinct()
        merged = incoming
        if _exists(spark, target_table):
            stored = spark.read.schema(incoming.schema).parquet(target_table)
            merged = merged.unionByName(_touched(stored, dates, "reading_date"))
        # The target is read and overwritten in one job: partitions are replaced only once all new ones are written.
        sinks.overwrite_partitions(V.latest_vintage(merged), target_table, ["reading_date"])

    return run


def start_upsert(stream: DataFrame, target_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(stream, upsert_latest_batch(target_table), checkpoint, available_now)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*READING_COLUMNS)


# --- vintages -----------------------------------------------------------------------------------

VINTAGE_KEY = ["plant_id", "reading_ts", "export_ts", "mw"]


def vintages_batch(target_table: str):
    """foreachBatch function: append each distinct (plant, time, fetch stamp, value) not stored
    by an earlier batch. Exact repeats are one poll; NaN is null. The target is partitioned by
    reading date, so the check against earlier batches reads only the dates in the batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        polls = batch.select("plant_id", "reading_ts", "export_ts", nan_to_null(F.col("mw")).alias("mw")).distinct() \
            .withColumn("reading_date", F.to_date("reading_ts"))
        if _exists(spark, target_table):
            dates = polls.select("reading_date").distinct()
            stored = _touched(spark.read.parquet(target_table), dates, "reading_date") \
                .where(F.col("batch_id") != batch_id).drop("batch_id")
            cond = [polls[c].eqNullSafe(stored[c]) for c in [*VINTAGE_KEY, "reading_date"]]
            polls = polls.join(stored, cond, "left_anti")
        polls = polls.checkpoint()
        _write_batch(polls, target_table, batch_id, ["reading_date"])

    return run


def start_vintages(stream: DataFrame, target_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(stream, vintages_batch(target_table), checkpoint, available_now)


# --- live generation mix ------------------------------------------------------------------------

def generation_mix_batch(register: DataFrame, latest_table: str, mix_table: str, mix):
    """foreachBatch function keeping hourly generation totals current.

    The batch is first merged into the latest-vintage table. Then every UTC date the batch can
    touch is recomputed: its totals depend only on readings within one day of it in local time,
    so those local dates are read back from the latest table, the mix is recomputed with ``mix``
    (``mix(latest_readings, register)``) and the UTC-date partitions are overwritten. Late rows and
    revised vintages therefore replace the totals they change.
    """
    upsert = upsert_latest_batch(latest_table)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(batch, batch_id)
        days = batch.select(F.to_date("reading_ts").alias("d")).distinct()
        utc_days = days.select(F.explode(F.array(F.date_sub("d", 1), F.col("d"), F.date_add("d", 1))).alias("utc_date")).distinct()
        local_days = utc_days.select(F.explode(F.array(F.date_sub("utc_date", 1), F.col("utc_date"),
                                                       F.date_add("utc_date", 1))).alias("reading_date")).distinct()
        latest = spark.read.parquet(latest_table).join(broadcast_if_small(local_days), "reading_date", "left_semi")
        totals = mix(latest.select(*READING_COLUMNS), register).withColumn("utc_date", F.to_date("utc_hour"))
        totals = totals.join(broadcast_if_small(utc_days), "utc_date", "left_semi")
        # One marker row (null product) per touched date, so a date whose totals all vanished
        # is still rewritten; readers drop the markers.
        markers = utc_days.select(F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("product"),
                                  F.lit(None).cast("timestamp_ntz").alias("utc_hour"), F.lit(None).cast("double").alias("value"),
                                  "utc_date")
        out = totals.select("country", "product", "utc_hour", "value", "utc_date").unionByName(markers)
        sinks.overwrite_partitions(out, mix_table, ["utc_date"])

    return run


def start_generation_mix(stream: DataFrame, register: DataFrame, latest_table: str, mix_table: str,
                         checkpoint: str, mix, available_now: bool = True) -> StreamingQuery:
    return _start(stream, generation_mix_batch(register, latest_table, mix_table, mix), checkpoint, available_now)


def read_mix(spark: SparkSession, table: str) -> DataFrame:
    """The live generation totals, without the per-date marker rows."""
    return spark.read.parquet(table).where(F.col("product").isNotNull()).select("country", "product", "utc_hour", "value")


__all__ = [
    "readings_stream", "start_drop_folder", "start_upsert", "start_vintages", "start_generation_mix",
    "read_appended", "read_latest", "read_mix",
]
