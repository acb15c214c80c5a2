"""Removal of byte strings that an earlier document holds already.

Whole copies of an earlier text go at once. The other texts are compared only around anchors that several
of them share: any two equal strings of LENGTH bytes hold the same smallest q-gram, their anchor. Around an
anchor, each text gives one short context. The suffixes of these contexts are merge-sorted; prefix polynomial
hashes and binary search find how far two suffixes agree. Equal strings then stand side by side. The bytes of
all neighbours are compared, so that a hash collision changes no result.

An anchor within a very common passage has too many contexts for one task. These contexts are dealt
out evenly; each task sends every different string once, with its smallest key, and learns which of them
have a smaller key elsewhere.

Two filters tell tasks which anchors are shared and which texts are copies. Where they fill up they let more
through, which costs time but changes no result; so the first one grows with the texts, up to a bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.steps import stored
from wattline.sources.tables import read_table

LENGTH = 50
GRAM = 24
REACH = LENGTH - GRAM  # bytes that a string may begin before its anchor
CONTEXT = REACH + LENGTH
SEGMENTS = 64
SEGMENT_BITS = 1 << 22  # the filter takes 32 MB, or up to four times as much for texts of more than FILTER_BYTES
FILTER_BYTES = 1 << 31
PART_BYTES = 16_000_000  # text whose contexts form one group, about
LOT = 3000  # contexts whose suffixes are sorted at a time, if no anchor has more
TEXT_BITS = 1 << 26  # the filter of first texts takes 8 MB
COMMON = 5000  # contexts from which on an anchor's are dealt over tasks
FEW = 8  # a task tells the number of an anchor's contexts from so many on, so counts are at most so many times too small
SPREAD = 8  # times as many groups for contexts of common anchors, as long as their number isn't known
DEALT = 2000  # neighbouring contexts of common anchors that stay together when these are dealt out
TOGETHER = 8000  # contexts of common anchors whose strings a task lists at a time, about
STRINGS = 500_000  # strings of common anchors that a task compares at a time, about
_FACTOR = 0x9E3779B97F4A7C15


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of each run of ``width`` values along the last axis, from prefix hashes of
    widths that double."""
    hashed, factor, done = codes.astype(np.uint64) + np.uint64(1), _FACTOR, 1
    out, taken = None, 0
    n = codes.shape[-1] - width + 1
    while width:
        if width & 1:
            part = hashed[..., taken:taken + n]
            out = part if out is None else out * np.uint64(factor) + part
            taken += done
        width >>= 1
        if width:
            hashed = hashed[..., :-done] * np.uint64(factor) + hashed[..., done:]
            factor, done = factor * factor % 2**64, 2 * done
    return out


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    done = 1
    n = len(values) - width + 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:n], values[width - done:width - done + n])


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the q-grams that are smallest in some string of LENGTH bytes, and their hashes."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = _windows(text, GRAM) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(_FACTOR)
    least = _sliding(grams, REACH + 1, np.minimum)
    around = np.r_[np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)]
    places = np.flatnonzero(_sliding(around, REACH + 1, np.maximum) == grams)
    return places, grams[places]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _bit(grams: np.ndarray, doublings: int = 0) -> np.ndarray:
    return (grams >> np.uint64(64 - 28 - doublings)).astype(np.int64)  # 64 segments of 2**22 bits or more


def _slot(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(26)


def shared_anchor_filter(texts: DataFrame, common: int = COMMON, chosen=iter, doublings: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the anchors that several rows of the column ``text`` hold, and the sorted slots (first 38 bits) of
    those with about ``common`` contexts or more. ``chosen`` picks the rows that count from a task's batches; ``doublings`` of the
    filter's size, ten at most, keep it sparse. Each task sends an anchor once, with whether it has met it in two texts."""
    segment_bits = SEGMENT_BITS << doublings

    def run(batches):
        for pdf in chosen(batches):
            found = [np.unique(_slot(anchors(_bytes(t))[1]), return_counts=True) for t in pdf["text"]]
            if found:
                slots, n = np.unique(np.concatenate([x for x, _ in found]), return_counts=True)
                contexts = n.copy()
                for x, times in found:
                    if (times > 1).any():
                        contexts[np.searchsorted(slots, x[times > 1])] += times[times > 1] - 1
                segment = (slots >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(segment, np.arange(SEGMENTS + 1))
                low, twice, often = slots.astype(np.uint32), n > 1, contexts >= FEW
                yield pd.DataFrame({"segment": range(SEGMENTS), "slots": [low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                                    "twice": [low[a:b][twice[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])],
                                    "often": [low[a:b][often[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])],
                                    "contexts": [contexts[a:b][often[a:b]].astype(np.int64).tobytes() for a, b in zip(cuts, cuts[1:])]})

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        slots = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for c in ("slots", "twice") for x in pdf[c]]))
        shared = slots[1:][slots[1:] == slots[:-1]]
        bits = np.zeros(segment_bits, np.uint8)
        bits[shared >> np.uint32(10 - doublings)] = 1
        first = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]][:len(slots)])
        different, contexts = slots[first], np.diff(np.r_[first, len(slots)])
        often, n = np.frombuffer(b"".join(pdf["often"]), np.uint32), np.frombuffer(b"".join(pdf["contexts"]), np.int64)
        np.add.at(contexts, np.searchsorted(different, often), n)
        return pd.DataFrame({"segment": [pdf["segment"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()],
                             "common": [different[contexts >= common].tobytes()]})

    made = (texts.mapInPandas(run, "segment int, slots binary, twice binary, often binary, contexts binary")
            .groupBy("segment").applyInPandas(meet, "segment int, bits binary, common binary").collect())
    bits = np.zeros((SEGMENTS, segment_bits // 8), np.uint8)
    for row in made:
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    slots = [np.frombuffer(row["common"], np.uint32) + (np.uint64(row["segment"]) << np.uint64(32)) for row in made]
    return bits.ravel(), np.sort(np.concatenate([np.empty(0, np.uint64), *slots]))


def _inside(contexts: np.ndarray) -> np.ndarray:
    """For each context and offset, whether the string of LENGTH bytes there lies within the text. The
    last two bytes of a context count those before it that precede the text, and those behind it."""
    offsets, before, behind = np.arange(REACH + 1), contexts[:, -2:-1], contexts[:, -1:]
    return (offsets >= before) & (offsets + LENGTH <= CONTEXT - behind.astype(np.int64))


def _suffix_order(codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Row numbers of ``codes`` for each offset (one line each), so that the suffixes from there on are in order
    within each group. ``first`` and ``size`` tell each row's group of neighbouring rows.

    A merge sort of all groups and offsets at once: each suffix finds its place in the neighbouring run by binary
    search. Two suffixes are compared by the byte behind their common start, which prefix hashes find in six steps."""
    rows, width = codes.shape
    codes = np.concatenate([codes.T, np.zeros((REACH + 64 - width, rows), np.uint8)])
    prefix = np.zeros((len(codes) + 1, rows), np.uint64)
    for i, line in enumerate(codes):
        prefix[i + 1] = prefix[i] * np.uint64(_FACTOR) + line + np.uint64(1)
    prefix, codes = prefix.ravel(), codes.ravel()
    steps = [(n, np.uint64(pow(_FACTOR, n, 2**64))) for n in (32, 16, 8, 4, 2, 1)]

    def precedes(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` stands before ``b``; both are places in the first line of their offset."""
        a, b = a.copy(), b.copy()
        hash_a, hash_b = prefix[a], prefix[b]
        for n, factor in steps:
            next_a, next_b = prefix[a + n * rows], prefix[b + n * rows]
            same = next_a - next_b == (hash_a - hash_b) * factor
            a += same * (n * rows)
            b += same * (n * rows)
            hash_a, hash_b = np.where(same, next_a, hash_a), np.where(same, next_b, hash_b)
        end = len(codes) - 1
        byte_a, byte_b = codes[np.minimum(a, end)], codes[np.minimum(b, end)]
        return (byte_a < byte_b) | (or_equal & (byte_a == byte_b))

    offsets = np.arange(REACH + 1)[:, None] * rows
    order = (offsets + np.arange(rows)).ravel()
    first, size = (offsets + first).ravel(), np.tile(size, REACH + 1)
    run = 1
    while (active := np.flatnonzero(size > run)).size:
        start, place = first[active], active - first[active]
        right = place // run % 2 == 1
        other = (place // run ^ 1) * run
        low, high = np.zeros(len(active), np.int64), np.clip(size[active] - other, 0, run)
        own = order[active]
        for _ in range(run.bit_length()):
            middle = (low + high) // 2
            open_ = low < high
            met = order[np.where(open_, start + other + middle, active)]
            before = precedes(met, own, right) & open_
            low, high = np.where(before, middle + 1, low), np.where(before | ~open_, high, middle)
        order[start + np.minimum(other, place // run * run) + place % run + low] = own
        run *= 2
    return order.reshape(REACH + 1, rows) - offsets


def earlier_strings(contexts: np.ndarray, keys_of: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each context and offset, whether a smaller key holds the same string of LENGTH bytes at that offset
    in a context of the same group. Rows of one group are neighbours."""
    inside, codes = _inside(contexts), np.ascontiguousarray(contexts[:, :CONTEXT])
    found = np.zeros(inside.shape, bool)
    new = np.r_[True, groups[1:] != groups[:-1]][:len(groups)]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(groups)])
    order = _suffix_order(codes, np.repeat(starts, sizes), np.repeat(sizes, sizes))
    strings = np.lib.stride_tricks.sliding_window_view(codes, LENGTH, axis=1)
    for offset, rows in enumerate(order):
        sorted_ = strings[rows, offset]
        differ = sorted_[1:] != sorted_[:-1]
        at, line = differ.argmax(axis=1), np.arange(len(rows) - 1)
        other = differ[line, at]
        if (other & ~new[1:] & (sorted_[1:][line, at] < sorted_[:-1][line, at])).any():  # a hash collision misled the sort
            _, ranks = np.unique(np.ascontiguousarray(strings[:, offset]).view(f"V{LENGTH}").ravel(), return_inverse=True)
            rows = np.lexsort((ranks, np.cumsum(new)))
            other = ranks[rows][1:] != ranks[rows][:-1]
        runs = np.flatnonzero(np.r_[True, other | new[1:]])
        keys = np.where(inside[rows, offset], keys_of[rows], np.iinfo(np.int64).max)
        found[rows, offset] = np.repeat(np.minimum.reduceat(keys, runs), np.diff(np.r_[runs, len(rows)])) < keys
    return found & inside


def _compared(around: np.ndarray, keys: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """:func:`earlier_strings` for contexts in any order, in lots of whole groups. Equal contexts are compared once."""
    whole = np.ascontiguousarray(around).view(f"V{CONTEXT + 2}").ravel()
    mixed = _mixed(around)
    order = np.lexsort((keys, mixed, grams))
    new = np.r_[True, (grams[order][1:] != grams[order][:-1]) | (whole[order][1:] != whole[order][:-1])][:len(order)]
    chosen = order[new]  # the smallest key of each different context
    groups, found = grams[chosen], np.zeros((len(chosen), REACH + 1), bool)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(groups)])
    sizes = np.diff(np.r_[starts, len(groups)])
    several = np.flatnonzero(np.repeat(sizes > 1, sizes))  # other contexts have nothing to be compared with
    ends = np.cumsum(sizes[sizes > 1])
    begin = 0
    while begin < len(several):
        end = ends[max(np.searchsorted(ends, begin + LOT, "right") - 1, np.searchsorted(ends, begin, "right"))]
        lot = several[begin:end]
        found[lot] = earlier_strings(around[chosen[lot]], keys[chosen[lot]], groups[lot])
        begin = end
    out, which = np.empty((len(order), REACH + 1), bool), np.cumsum(new) - 1
    out[order] = found[which] | (keys[chosen][which] < keys[order])[:, None]
    return out & _inside(around)


def _mixed(around: np.ndarray) -> np.ndarray:
    """One hash of each row, to bring equal ones together."""
    out = np.zeros(len(around), np.uint64)
    for column in around.T:
        out = out * np.uint64(_FACTOR) + column + np.uint64(1)
    return out


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed value."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(c.tobytes() for c in columns))


def unpacked(values, types: tuple[str, ...]) -> list[np.ndarray]:
    """The columns of all packed values, one behind the other."""
    out = [[np.empty(0, t)] for t in types]
    widths = [np.dtype(t).itemsize for t in types]
    for value in values:
        raw, at = zstandard.ZstdDecompressor().decompress(value), 0
        n = len(raw) // sum(widths)
        for column, t, width in zip(out, types, widths):
            column.append(np.frombuffer(raw, t, n, at))
            at += n * width
    return [np.concatenate(column) for column in out]


def _spans(rows: np.ndarray, starts: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of what the found strings of each context cover. It is one span: all of them hold the anchor."""
    row = np.flatnonzero(found.any(axis=1))
    found = found[row]
    return rows[row], starts[row] + found.argmax(axis=1), starts[row] + REACH - found[:, ::-1].argmax(axis=1) + LENGTH


STRING = ("u8", "i8", f"V{LENGTH}")  # hash, key, bytes
PLACED = ("i8", "i4", "i4", f"V{CONTEXT + 2}")  # key, hash of the text, start, context


def _least_keys(hashes: np.ndarray, keys: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest key among equal strings, for each string, and one row number of each different string."""
    order = np.lexsort((keys, hashes))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
    if (~new[1:] & (strings[order][1:] != strings[order][:-1])).any():  # different strings with one hash
        _, ranks = np.unique(strings, return_inverse=True)
        order = np.lexsort((keys, ranks))
        new = np.r_[True, ranks[order][1:] != ranks[order][:-1]]
    least = np.empty(len(keys), np.int64)
    least[order] = keys[order[new]][np.cumsum(new) - 1]
    return least, order[new]


def _strings(around: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which strings of the contexts lie within their text, and the hash, key and bytes of each of these."""
    inside, codes = _inside(around), np.ascontiguousarray(around[:, :CONTEXT])
    strings = np.lib.stride_tricks.sliding_window_view(codes, LENGTH, axis=1)[inside]
    return inside, [_windows(codes, LENGTH)[inside], np.broadcast_to(keys[:, None], inside.shape)[inside],
                    np.ascontiguousarray(strings).view(f"V{LENGTH}").ravel()]


def _spans_of_common(contexts: DataFrame, schema: str) -> DataFrame:
    """Spans of a stored table of packed contexts of common anchors, which lie in even parts. These are joined to
    about TOGETHER contexts each: every part sends strings to every range, so many small ones would mean very many pieces."""
    total = contexts.agg(F.sum("start")).first()[0] or 0
    ranges = total * (REACH + 1) // STRINGS + 16
    contexts = contexts.withColumn("part", F.pmod("part", F.lit(total // TOGETHER + 1)))

    def placed(pdf: pd.DataFrame):
        keys, text_keys, starts, around = unpacked(pdf["data"], PLACED)
        return keys, text_keys, starts, around.view(np.uint8).reshape(-1, CONTEXT + 2)

    def ask(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, _, _, around = placed(pdf)
        order = np.lexsort((keys, _mixed(around)))
        chosen = order[np.r_[True, (around[order[1:]] != around[order[:-1]]).any(axis=1)][:len(order)]]
        strings = _strings(around[chosen], keys[chosen])[1]  # of the smallest key of each different context
        strings = [x[_least_keys(*strings)[1]] for x in strings]
        at = ((strings[0] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        used, cuts = np.unique(at[order], return_index=True)
        pieces = zip(cuts, np.r_[cuts[1:], len(order)])
        return pd.DataFrame({"range": used, "part": pdf["part"].iloc[0], "strings": [packed(*(x[order[a:b]] for x in strings)) for a, b in pieces]})

    def answer(pdf: pd.DataFrame) -> pd.DataFrame:
        asked = [unpacked([x], STRING) for x in pdf["strings"]]
        hashes, keys, strings = map(np.concatenate, zip(*asked))
        least, at, out = _least_keys(hashes, keys, strings)[0], 0, []
        for own in asked:
            lower = least[at:at + len(own[1])]
            earlier = lower < own[1]
            out.append(packed(own[0][earlier], lower[earlier], own[2][earlier]))
            at += len(lower)
        return pd.DataFrame({"part": pdf["part"], "strings": out})

    def mark(pdf: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        keys, text_keys, starts, around = placed(pdf)
        inside, own = _strings(around, keys)
        least = _least_keys(*map(np.concatenate, zip(own, unpacked(answers["strings"], STRING))))[0][:len(own[1])]
        found = np.zeros(inside.shape, bool)
        found[inside] = least < own[1]
        row, start, end = _spans(np.arange(len(keys)), starts, found)
        return pd.DataFrame({"key": keys[row], "text_key": text_keys[row], "start": start, "end": end})

    answers = (contexts.groupBy("part").applyInPandas(ask, "range long, part long, strings binary")
               .groupBy("range").applyInPandas(answer, "part long, strings binary"))
    return contexts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(mark, schema)


def first_texts(texts: DataFrame) -> np.ndarray:
    """Bits of the rows that hold their text first, by the column ``bit``: a row whose bit is missing is a copy."""
    first = texts.groupBy(F.sha2("text", 256)).agg(F.min(F.struct("key", "bit")).alias("first")).select((F.col("first.bit") + 1).alias("bit"))
    bit = F.col("bit")  # bitmaps count from 1
    bits = np.zeros((TEXT_BITS // 32768, 4096), np.uint8)
    for bucket, found in first.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect():
        bits[bucket - 1] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """``key``, ``text_key`` (a hash of the text) and ``spans``, an array of (start, end) in bytes
    that a document with a smaller key holds too. Spans may overlap. Rows with a null key or text take no
    part, and rows that share a key do not count as earlier to each other. Contexts of anchors with about
    ``common`` of them or more are dealt over tasks."""
    context = documents.sparkSession.sparkContext
    texts = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.hash(text).alias("text_key"), F.col(text).alias("text"),
        F.pmod(F.xxhash64(F.col(key).cast("long"), text), F.lit(TEXT_BITS)).alias("bit"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    first = context.broadcast(first_texts(texts))

    def is_first(bit: pd.Series) -> np.ndarray:
        bit = bit.to_numpy()
        return first.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1

    def without_copies(batches):
        for pdf in batches:
            yield pdf.loc[is_first(pdf["bit"]), ["text"]]

    doublings = min(2, (size // FILTER_BYTES).bit_length())
    held_by_several, slots = shared_anchor_filter(texts.select("text", "bit"), common, without_copies, doublings)
    shared = context.broadcast((held_by_several, np.append(slots, np.uint64(2**64 - 1))))

    def spans_of(keys, text_keys, start, end) -> pd.DataFrame:
        return pd.DataFrame({"part": keys % parts, "key": keys, "text_key": text_keys, "start": start, "end": end, "data": None})

    def contexts(batches):
        bits, dealt = shared.value
        for whole in batches:
            new = is_first(whole["bit"])
            copies = whole[~new]
            ends = np.array([len(_bytes(t)) for t in copies["text"]], np.int64)
            yield spans_of(copies["key"].to_numpy(), copies["text_key"].to_numpy(), 0, ends)[ends >= LENGTH]
            whole = whole[new].sort_values("key")
            for _, pdf in whole.groupby(whole["text"].str.len().cumsum() // (PART_BYTES // 2)):
                rows, starts, grams, around = [], [], [], []
                for row, t in enumerate(pdf["text"]):
                    codes = _bytes(t)
                    places, hashes = anchors(codes)
                    bit = _bit(hashes, doublings)
                    held = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    if held.any():
                        places = places[held]
                        padded = np.concatenate([np.zeros(REACH, np.uint8), codes, np.zeros(LENGTH, np.uint8)])
                        behind = np.clip(places + LENGTH - len(codes), 0, LENGTH)
                        near = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[places]
                        around.append(np.c_[near, np.clip(REACH - places, 0, REACH).astype(np.uint8), behind.astype(np.uint8)])
                        rows.append(np.full(len(places), row))
                        starts.append(places - REACH)
                        grams.append(hashes[held])
                if not rows:
                    continue
                rows, starts, grams, around = map(np.concatenate, (rows, starts, grams, around))
                ids, text_keys = pdf["key"].to_numpy(), pdf["text_key"].to_numpy()
                apart = dealt[np.searchsorted(dealt, _slot(grams))] == _slot(grams)
                lot = (ids[0] + np.cumsum(apart) // DEALT).astype(np.uint64) * np.uint64(_FACTOR) >> np.uint64(32)
                part = (np.where(apart, lot % np.uint64(SPREAD * parts), grams % np.uint64(parts)) * np.uint64(2)).astype(np.int64) + apart
                order = np.argsort(part, kind="stable")
                used, cuts = np.unique(part[order], return_index=True)
                pieces = [order[a:b] for a, b in zip(cuts, np.r_[cuts[1:], len(order)])]
                yield pd.DataFrame({"part": used // 2, "key": None, "text_key": None, "start": [len(x) for x in pieces], "end": used % 2, "data": [
                    packed(ids[rows[x]], text_keys[rows[x]].astype("i4"), starts[x].astype("i4"), around[x]) for x in pieces]})

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        ready = pdf["data"].isna()
        apart = ~ready & (pdf["end"] == 1)
        keys, text_keys, starts, around = unpacked(pdf["data"][~ready & ~apart], PLACED)
        around = around.view(np.uint8).reshape(-1, CONTEXT + 2)
        found = _compared(around, keys, _mixed(around[:, REACH:REACH + GRAM]))
        row, start, end = _spans(np.arange(len(keys)), starts, found)
        return pd.concat([pdf[ready | apart], spans_of(keys[row], text_keys[row], start, end)])

    schema = "key long, text_key int, start long, end long"
    whole = f"part long, {schema}, data binary"
    found = texts.mapInPandas(contexts, whole).groupBy("part").applyInPandas(compare, whole)
    if len(slots):
        found = stored(found)
        apart = _spans_of_common(found.where("data is not null"), schema)
        found = found.where("data is null").select(*apart.columns).unionAll(apart)
    both = F.shiftleft("start", 32).bitwiseOR(F.col("end"))  # one number for each span, as these are shuffled
    return (found.groupBy("key", "text_key").agg(F.collect_set(both).alias("spans")).select(F.col("key").alias(key), "text_key", F.transform(
        "spans", lambda x: F.struct(F.shiftright(x, 32).alias("start"), x.bitwiseAND(F.lit(2**32 - 1)).alias("end"))).alias("spans")))


def remove_spans(documents: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` of every document with ``n_bytes``, ``n_removed``, ``n_spans`` (runs that went) and
    ``kept``, the bytes that stay. Null texts are empty."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for whole, runs in zip(texts, found):
            codes = _bytes(whole)
            change = np.zeros(len(codes) + 1, np.int64)
            if runs is not None and len(runs):
                np.add.at(change, [r["start"] for r in runs], 1)
                np.add.at(change, [r["end"] for r in runs], -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((len(codes), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum()), codes[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    keyed = documents.select(F.col(key), F.col(text).alias("text"), F.hash(text).alias("text_key"))
    return (keyed.join(spans, [key, "text_key"], "left").withColumn("_cut", cut("text", "spans")).select(key, "_cut.*"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once all strings of 50 bytes of earlier documents are removed."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    kept = remove_spans(documents, repeated_spans(documents))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
