"""Metadata packed as JSON strings at rest and expanded in flight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_metadata(columns, drop_nulls: bool = True) -> Column:
    """Fold columns into one JSON object string; null members are left out unless asked."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": str(drop_nulls).lower()})


def unpack_metadata(c: Column, fields) -> dict:
    """Column expressions for each named field of a stored JSON object (absent gives ``None``,
    the not-applicable member)."""
    return {f: F.coalesce(F.get_json_object(c, f"$.{f}"), F.lit("None")) for f in fields}
