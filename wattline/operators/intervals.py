"""Overlapping validity made disjoint, and lookups by date that match at most once."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.lookup import broadcast_if_small


def disjoint_versions(versions: DataFrame, key: list[str], start: str, end: str, rank: list[str]) -> DataFrame:
    """Cut versions that overlap within a ``key`` into pieces that don't: on every date the version with the
    greatest ``rank`` (whole numbers, the first one decides) of those valid is kept.

    Versions are valid from ``start`` up to, not including, ``end``; a null ``end`` is open, and
    versions without a start, or that end before it, are never valid. A version can come back after one that
    outranked it has ended. The pieces carry all columns. The work is one pass over the sorted versions
    of a key, with only those still valid in memory; comparing every version with every date at which
    another begins or ends would grow with the square of their number.
    """
    columns = versions.columns
    valid = versions.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(start) < F.col(end))))
    others = [c for c in columns if c not in (*key, start, *rank)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_start, at_end = columns.index(start), columns.index(end)
        places, ranks = [columns.index(c) for c in key], [columns.index(c) for c in rank]
        held, active, now, pieces, count = None, [], None, [], 0

        def advance(until) -> None:
            """Write the winning versions from ``now`` to ``until`` (None: to the end of the last one)."""
            nonlocal now
            while active and now is not None and (until is None or now < until):
                row = active[0][2]
                stop = row[at_end]
                if stop is not None and stop <= now:
                    heapq.heappop(active)
                    continue
                to = stop if until is None or (stop is not None and stop < until) else until
                if pieces and pieces[-1][0] is row and pieces[-1][2] == now:
                    pieces[-1][2] = to
                else:
                    pieces.append([row, now, to])
                now = to

        def written(kind: pa.Schema, rows: list) -> pa.RecordBatch:
            full = [[*row[:at_start], since, *row[at_start + 1:]] for row, since, _ in rows]
            for out, (_, _, to) in zip(full, rows):
                out[at_end] = to
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in full], f.type) for i, f in enumerate(kind)], schema=kind)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                own = [row[i] for i in places]
                if own != held:
                    advance(None)
                    held, now = own, None
                    active.clear()
                advance(row[at_start])
                now, count = row[at_start], count + 1
                heapq.heappush(active, ([-row[i] for i in ranks], count, row))
            yield written(batch.schema, pieces[:-1])  # the last piece may still grow
            del pieces[:-1]
        if held is not None:
            advance(None)
            yield written(batch.schema, pieces)

    ordered = valid.repartition(*key).sortWithinPartitions(*key, start, *rank, *others)
    return ordered.mapInArrow(cut, versions.schema)


def version_on(facts: DataFrame, versions: DataFrame, key: list[str], date: Column, start: str, end: str, most_rows: int = 1_000_000) -> DataFrame:
    """``facts`` with the columns of the version of their ``key`` that is valid on ``date``, null where none is.
    ``versions`` must be disjoint (:func:`disjoint_versions`) and have ends, so each fact stays one row. Both sides
    meet by key and calendar year, so a key with a long history is spread over its years."""
    years = F.sequence(F.year(start), F.year(F.date_sub(F.col(end), 1)))
    by_year = versions.withColumn("_year", F.explode(years))
    renamed = by_year.withColumnsRenamed({c: f"_{c}" for c in key})
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    inside = (F.col("_on") >= F.col(start)) & (F.col("_on") < F.col(end)) & (F.year("_on") == F.col("_year"))
    joined = facts.withColumn("_on", date).join(broadcast_if_small(renamed, most_rows), [*match, inside], "left")
    return joined.drop("_on", "_year", *(f"_{c}" for c in key))
