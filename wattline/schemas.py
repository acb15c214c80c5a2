"""Schemas of the landed tables and of the tables the jobs produce.

Every read names its schema, so a drifted file fails loudly instead of being re-typed.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT, BIN = T.TimestampNTZType(), T.DateType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The twelve code columns that identify a datapoint fact.
FACT_KEYS = (
    "provider", "source", "area", "to_area", "entity", "detail",
    "product", "flow", "sector", "frequency", "period", "unit",
)

PLANT_READINGS = _struct(
    ("plant_id", L), ("reading_ts", TS), ("mw", D), ("forecast_mw", D),
    ("status", S), ("file_path", S), ("export_ts", TS),
)
PLANTS = _struct(
    ("plant_id", L), ("valid_from", DT), ("valid_to", DT), ("plant_name", S), ("region", S),
    ("fuel_label", S), ("country", S), ("time_zone", S), ("capacity_mw", D),
)
SOURCE_FILES = _struct(
    ("code", S), ("url", S), ("path", S), ("modification_time", TS), ("length", L), ("content", BIN),
)
SOURCE_MANIFEST = _struct(
    ("code", S), ("long_name", S), ("url", S), ("path", S), ("checksum", S),
    ("last_download", TS), ("last_update", TS),
)
FACT_BATCH = _struct(*[(k, S) for k in FACT_KEYS], ("original", B), ("value", D))
FACT_STORE = _struct(*[(k, S) for k in FACT_KEYS], ("original", B), ("value", D),
                     ("date_created", TS), ("date_modified", TS))
SERIES_FEED = _struct(("line_no", L), ("body", S))
SHEET_CELLS = _struct(("source", S), ("sheet", S), ("row", I), ("col", I), ("text", S))
AREAS = _struct(("code", S), ("long_name", S), ("iso_alpha_2", S), ("iso_alpha_3", S))
TERM_VOCABULARY = T.StructType([
    T.StructField("dimension", S), T.StructField("code", S), T.StructField("long_name", S),
    T.StructField("keywords", T.ArrayType(S)), T.StructField("ordinal", I),
])
UNIT_FACTORS = _struct(("label", S), ("unit", S), ("factor", D))

TABLES = {
    "plant_readings": PLANT_READINGS,
    "plants": PLANTS,
    "source_files": SOURCE_FILES,
    "source_manifest": SOURCE_MANIFEST,
    "fact_store": FACT_STORE,
    "fact_batch": FACT_BATCH,
    "series_feed": SERIES_FEED,
    "sheet_cells": SHEET_CELLS,
    "areas": AREAS,
    "term_vocabulary": TERM_VOCABULARY,
    "unit_factors": UNIT_FACTORS,
}

# Electricity observation, the canonical output of the power jobs.
ELECTRICITY_OBSERVATION = _struct(
    ("local_datetime", TS), ("local_date", DT), ("utc_datetime", TS), ("utc_date", DT),
    ("country", S), ("region", S), ("metric", S), ("product", S), ("source", S),
    ("flow_1", S), ("flow_2", S), ("flow_3", S), ("flow_4", S), ("value", D), ("export_ts", TS),
)
