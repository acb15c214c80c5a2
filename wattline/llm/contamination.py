"""Benchmark decontamination by the q-gram lemma.

A text region that equals a benchmark item but for at most k edits shares at least
m + 1 - q * (k + 1) of the item's q-grams with it (m: the item's length), and all of these lie on
diagonals (offset in the text less offset in the item) at most k apart. Shared q-grams are counted in overlapping bands
of diagonals, regions below the bound are dropped, and the rest is verified by banded alignment.

The benchmark is sent to the tasks in blocks of a fixed size, one pass over the documents for each
block, so no broadcast grows with it. Nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

Q = 12
EDIT_SHARE = 0.06  # edits allowed for each byte of an item
BLOCK_BYTES = 4_000_000  # benchmark text sent to the tasks at a time
SLICE = 4_000_000  # bytes of a text looked at at a time
FILTER_BITS = 22
LOT_HITS = 1_000_000  # shared q-grams counted at a time


def normalized(text: str | None) -> bytes:
    """UTF-8 text with A-Z in lower case and each run of white space as one blank."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def edit_budget(length: int) -> int:
    """Edits allowed for an item, kept so low that the lemma still asks for a shared q-gram."""
    return max(0, min(int(EDIT_SHARE * length), (length + 1) // Q - 2))


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hash of the 12 bytes that start at each place."""
    m = np.uint64(0x9E3779B97F4A7C15)
    powers = [m]
    for _ in range(3):
        powers.append(np.multiply(powers[-1:], powers[-1])[0])
    if len(text) < Q:
        return np.empty(0, np.uint64)
    one = text.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * powers[0] + one[1:]
    four = two[:-2] * powers[1] + two[2:]
    eight = four[:-4] * powers[2] + four[4:]
    return (eight[:-4] * powers[2] + four[8:]) * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class ItemIndex:
    """A block of benchmark items: every q-gram with its item and offset, sorted by hash. Equal q-grams that follow each
    other are one entry with their number, ``run``."""

    items: list
    texts: list[bytes]
    grams: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    run: np.ndarray
    seen: np.ndarray


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal hashes begins, and its length."""
    starts = np.flatnonzero(np.r_[len(hashes) > 0, hashes[1:] != hashes[:-1]])
    return starts, np.diff(np.r_[starts, len(hashes)])


def index_items(items: list[tuple[object, str]]) -> ItemIndex:
    texts = [normalized(text) for _, text in items]
    hashes = [gram_hashes(np.frombuffer(t, np.uint8)) for t in texts]
    runs = [_runs(h) for h in hashes]
    grams = np.concatenate([np.empty(0, np.uint64), *(h[starts] for h, (starts, _) in zip(hashes, runs))])
    owner = np.repeat(np.arange(len(texts)), [len(starts) for starts, _ in runs])
    offset, run = (np.concatenate([np.empty(0, np.int64), *(r[i] for r in runs)]) for i in (0, 1))
    order = np.argsort(grams, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[grams >> np.uint64(64 - FILTER_BITS)] = True
    return ItemIndex([i for i, _ in items], texts, grams[order], owner[order], offset[order], run[order], seen)


def _on_or_above(diagonal: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Of all pairs of one of ``rows`` places in the text with one of ``columns`` in an item, how many lie on this diagonal or above."""
    triangle = lambda n: np.maximum(n, 0) * (np.maximum(n, 0) + 1) // 2
    return triangle(rows - diagonal) - triangle(-diagonal) - triangle(rows - diagonal - columns) + triangle(-diagonal - columns)


def _regions(text: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int]]:
    """(item, first diagonal, last diagonal) of the bands that share enough q-grams, those that overlap as one. Runs of equal q-grams
    are counted at once, so a long line of dashes costs no more than other text."""
    hashes = gram_hashes(text)
    places, lengths = _runs(hashes)
    known = index.seen[hashes[places] >> np.uint64(64 - FILTER_BITS)]
    places, lengths = places[known], lengths[known]
    low, high = (np.searchsorted(index.grams, hashes[places], side) for side in ("left", "right"))
    hit = high > low
    places, lengths, low, width = places[hit], lengths[hit], low[hit], (high - low)[hit]
    if not len(places):
        return []
    sizes = np.array([len(t) for t in index.texts])
    steps = np.array([edit_budget(n) for n in sizes]) + 1
    counted = [[], []]
    lots = np.cumsum(width) // LOT_HITS
    for lot in np.unique(lots):
        part = lots == lot
        own, first = width[part], low[part]
        rows = np.repeat(first - np.r_[0, np.cumsum(own)[:-1]], own) + np.arange(own.sum())
        item, inside, long = index.owner[rows], index.run[rows], np.repeat(lengths[part], own)
        base, step = np.repeat(places[part], own) - index.offset[rows], steps[index.owner[rows]]
        for shift in (0, 1):  # bands of twice the step, each overlapping the next by half
            bottom, top = ((d + shift * step) // (2 * step) for d in (base - inside + 1, base + long - 1))
            spread = top - bottom + 1
            each = np.repeat(np.arange(len(base)), spread)
            band = bottom[each] + np.arange(len(each)) - np.repeat(np.cumsum(spread) - spread, spread)
            edge = (2 * band - shift) * step[each] - base[each]
            shared = _on_or_above(edge, long[each], inside[each]) - _on_or_above(edge + 2 * step[each], long[each], inside[each])
            keys, at = np.unique((item[each] << 40) + band + (1 << 39), return_inverse=True)
            counted[shift].append((keys, np.bincount(at, shared)))
    least = sizes + 1 - Q * steps
    bands = []
    for shift, parts in enumerate(counted):
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        item, band = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 39)
        enough = np.bincount(at, np.concatenate([n for _, n in parts])) >= least[item]
        start = ((2 * band - shift) * steps[item])[enough]
        bands += zip(item[enough].tolist(), start.tolist(), (start + 2 * steps[item[enough]] - 1).tolist())
    found = []
    for i, first, last in sorted(bands):
        if found and found[-1][0] == i and first <= found[-1][2]:
            found[-1] = (i, found[-1][1], max(last, found[-1][2]))
        else:
            found.append((i, first, last))
    return found


def align(item: bytes, text: bytes, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and any part of ``text`` that lies between these diagonals, give or take the budget, with that part's
    start and end; None beyond the budget. Among equal parts the first ends first."""
    low, high = first - budget, last + budget
    at = text.find(item, max(0, low), max(0, high + len(item)))
    if at >= 0:
        return 0, at, at + len(item)
    if not budget:
        return None
    width = high - low + 1
    band = np.zeros(width + len(item), np.uint8)  # the text that the band passes; zeros stand beyond its ends
    part = np.frombuffer(text, np.uint8)[max(0, low):max(0, high + len(item))]
    band[max(0, -low):max(0, -low) + len(part)] = part
    columns = np.arange(width)
    scale = width + 1  # costs and starts are packed together, so that minima carry their start
    row, slope = columns.copy(), columns * scale
    for i, byte in enumerate(item):  # each step moves the row by one place, so a column is a diagonal
        through = row + np.where(band[i:i + width] == byte, 0, scale)
        through[:-1] = np.minimum(through[:-1], row[1:] + scale)
        row = np.minimum.accumulate(through - slope) + slope
    best = int(np.argmin(row // scale))
    edits, begin = divmod(int(row[best]), scale)
    inside = lambda place: min(max(0, place), len(text))
    return (edits, inside(low + begin), inside(low + best + len(item))) if edits <= budget else None


def leaks_in(text: str | None, index: ItemIndex) -> list[tuple]:
    """(item, start, end, edits) of each benchmark item found; offsets count bytes of the normalised
    text. The best place of each region is given, regions with the same place once."""
    whole = normalized(text)
    longest = max(map(len, index.texts), default=0)
    found = set()
    for begin in range(0, max(1, len(whole)), SLICE):
        piece = whole[begin:begin + SLICE + 2 * longest]
        for i, first, last in _regions(np.frombuffer(piece, np.uint8), index):
            place = align(index.texts[i], piece, first, last, edit_budget(len(index.texts[i])))
            if place:
                found.add((i, begin + place[1], begin + place[2], place[0]))
    return [(index.items[i], *rest) for i, *rest in sorted(found)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each benchmark item that stands in a document with at most 6 % of edits:
    ``key``, ``item``, ``start``, ``end`` and ``edits``. Offsets count bytes of the document after
    normalising (lower-case A-Z, single blanks). Null texts and items shorter than a q-gram hold no
    evidence and are never found; repeated rows give repeated results."""
    items = benchmark.where(F.octet_length(item_text) >= Q).select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    types = dict(documents.dtypes)[key], dict(benchmark.dtypes)[item]
    schema = f"`{key}` {types[0]}, `{item}` {types[1]}, start long, end long, edits int"
    source = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        shared = documents.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in part.collect()]))

        def scan(batches):
            for pdf in batches:
                rows = [(k, *leak) for k, t in zip(pdf["key"], pdf["text"]) for leak in leaks_in(t, shared.value)]
                yield pd.DataFrame(rows, columns=[key, item, "start", "end", "edits"])

        return source.mapInPandas(scan, schema)

    return reduce(DataFrame.unionAll, map(search, range(blocks)))


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark item. Documents are told apart by their
    text, so null and repeated keys do no harm."""
    marked = documents.withColumn("_text_key", F.md5(F.coalesce(F.col(text), F.lit(""))))
    found = find_leaks(marked, benchmark, "_text_key", text).select("_text_key").distinct()
    return marked.join(found, "_text_key", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in the documents, whole or slightly edited."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
