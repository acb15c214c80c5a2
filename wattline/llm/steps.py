"""Intermediate tables that cut a long plan and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wattline.session import checkpoint_dir


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once as Parquet below the shared checkpoint folder and read from there. A checkpoint would compute them
    twice: once to run, once to write. The table stays in that folder; whoever owns it empties it."""
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/steps/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
