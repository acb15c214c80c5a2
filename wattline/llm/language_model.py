"""Scoring text with a log-frequency Bloom filter.

Counts of all words and word pairs of the training texts are rounded down to powers of two. An n-gram whose
count has the level j goes into the filter j times, marked 1 to j, so the filter needs no numbers: a
reader probes mark after mark until one is missing. The filter is made in segments by tasks, each as
large as its marks ask for. Up to BROADCAST_BYTES it is sent to the workers; a larger one stays where it
is, and the n-grams of the texts are sent to their segments. Both ways give the same scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.words import sequence_hashes, word_hashes
from wattline.sources.tables import read_table

END = np.uint64(0x5BD1E9955BD1E995)  # stands behind the last word of every text, and before the first
COUNTED = 262_144  # exact counts of words with at least 1/COUNTED of all tokens go to the workers: no more than so many
SEGMENT_TOKENS = 1_000_000  # training tokens for each segment of the filter
LEAST_SEGMENTS = 64
BITS_PER_MARK = 10
PROBES = 3
BROADCAST_BYTES = 1 << 28
LOT_BYTES = 8_000_000  # text that a task scores at a time where the filter isn't sent to it
SLICE = 1000  # texts that are scored at a time where it is
PAIR_WEIGHT = 0.3  # share of a word's probability that follows from the word before it
SCORES = "n_tokens long, known long, base double, score double, rare array<long>"


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in one array, each text's end included, and the text of each token."""
    parts = [np.append(word_hashes(t), END) for t in texts]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token behind the one before it; the first of a text stands behind an end."""
    return sequence_hashes(np.r_[END, tokens], 2)


def count_words(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` for every different token of the column ``text``, summed in each task first."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                found, n = np.unique(_tokens(pdf["text"])[0], return_counts=True)
                yield pd.DataFrame({"gram": found.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _segment(grams: np.ndarray, segments: int) -> np.ndarray:
    """Segment of each n-gram; it grows with the hash."""
    return ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _by_segment(grams: np.ndarray, segments: int):
    """(segment, its part of the sorted ``grams`` as a slice) for each segment that has any."""
    cuts = np.searchsorted(_segment(grams, segments), np.arange(segments + 1))
    return [(i, slice(cuts[i], cuts[i + 1])) for i in np.flatnonzero(np.diff(cuts)).tolist()]


def _levels(grams: np.ndarray, bits: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Number of marks of each n-gram in ``bits``, where its segment has ``size`` bits from ``start`` on."""
    level, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
    while len(left):
        held = np.ones(len(left), bool)
        for place in _places(grams[left], level[left] + 1, size[left]):
            place += start[left]
            held &= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        left = left[held]
        level[left] += 1
    return level


def _places(grams: np.ndarray, mark: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Bits of an n-gram under a mark, in a segment of ``size`` bits."""
    mixed = (grams ^ (mark.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    first, step = (mixed >> np.uint64(32)).astype(np.int64), (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return [(first + i * step) % size for i in range(PROBES)]


def _middle(level: np.ndarray) -> np.ndarray:
    """Count that a level stands for: the middle of what was rounded down to it; 0 for no level."""
    return np.select([level == 0, level == 1], [0.0, 1.0], 2.0 ** (level - 0.5))


@dataclass
class LogFrequencyFilter:
    """Bits of all segments, and the first bit of each; see the module's description."""

    bits: np.ndarray
    starts: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Each n-gram's rounded count; 0 if it isn't held."""
        different, back = np.unique(grams, return_inverse=True)
        segment = _segment(different, len(self.starts) - 1)
        return _middle(_levels(different, self.bits, self.starts[segment], np.diff(self.starts)[segment]))[back]


def filter_segments(texts: DataFrame, segments: int) -> DataFrame:
    """``segment`` and ``bits`` of the filter over all words and word pairs of the column ``text``.
    Tasks count their own n-grams first."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                tokens = _tokens(pdf["text"])[0]
                for grams in (tokens, _pairs(tokens)):
                    found, n = np.unique(grams, return_counts=True)
                    parts = _by_segment(found, segments)
                    yield pd.DataFrame({"segment": [i for i, _ in parts], "grams": [found[p].tobytes() for _, p in parts],
                                        "n": [n[p].astype(np.int32).tobytes() for _, p in parts]})

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        grams, n = np.frombuffer(b"".join(pdf["grams"]), np.uint64), np.frombuffer(b"".join(pdf["n"]), np.int32)
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        grams, level = grams[first], np.frexp(np.add.reduceat(n[order].astype(np.int64), first))[1]
        bits = np.zeros(-(-int(level.sum()) * BITS_PER_MARK // 8) * 8, np.uint8)
        for mark in range(1, int(level.max()) + 1):
            marked = grams[level >= mark]
            for place in _places(marked, np.full(len(marked), mark), np.int64(len(bits))):
                bits[place] = 1
        return pd.DataFrame({"segment": [pdf["segment"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return (texts.select("text").mapInPandas(run, "segment int, grams binary, n binary")
            .groupBy("segment").applyInPandas(fill, "segment int, bits binary"))


def _collected(held: DataFrame, segments: int) -> LogFrequencyFilter:
    sizes = np.ones(segments, np.int64)  # a segment without marks has one empty byte
    for row in held.select("segment", F.octet_length("bits").alias("size")).collect():
        sizes[row["segment"]] = row["size"]
    starts = np.r_[0, np.cumsum(sizes)]
    bits = np.zeros(starts[-1], np.uint8)
    for row in held.toLocalIterator():
        bits[starts[row["segment"]]:starts[row["segment"] + 1]] = np.frombuffer(row["bits"], np.uint8)
    return LogFrequencyFilter(bits, starts * 8)


@dataclass
class _Words:
    """Exact counts of the common words, by sorted hash, and the size of the training texts."""

    grams: np.ndarray
    n: np.ndarray
    whole: float

    def score(self, texts, counts) -> pd.DataFrame:
        """The columns of SCORES for each text. ``counts`` gives the filter's counts of n-grams."""
        tokens, at = _tokens(texts)
        place = np.minimum(np.searchsorted(self.grams, tokens), len(self.grams) - 1)
        known = (self.grams[place] == tokens) & (self.n[place] > 0)
        summed = lambda values: np.bincount(at, values, minlength=len(texts))
        own, together = counts(tokens), counts(_pairs(tokens))
        context = np.r_[counts(np.array([END])), own[:-1]]
        follows = together / np.maximum(np.maximum(context, together), 1)
        chance = np.where(context > 0, PAIR_WEIGHT, 0) * follows + np.where(context > 0, 1 - PAIR_WEIGHT, 1) * (own + 0.5) / self.whole
        rare = np.split(tokens[~known].view(np.int64), np.cumsum(np.bincount(at[~known], minlength=len(texts)))[:-1])
        exact = np.where(known, np.log10((self.n[place] + 0.5) / self.whole), 0.0)
        return pd.DataFrame({"n_tokens": np.bincount(at, minlength=len(texts)), "known": summed(known).astype(np.int64),
                             "base": summed(exact), "score": summed(np.log10(chance)), "rare": rare})


def _scores_at_segments(texts: DataFrame, held: DataFrame, segments: int, words) -> DataFrame:
    """``_row`` and the columns of SCORES for a stored table of ``_row`` and ``text``. Neighbouring texts
    form lots; each lot's n-grams are looked up where their segments are."""
    def deal(batches):
        lot, size = TaskContext.get().partitionId() << 32, 0
        for pdf in batches:
            lots = []
            for t in pdf["text"]:
                if size and size + len(t or "") > LOT_BYTES:
                    lot, size = lot + 1, 0
                size += len(t or "") + 100
                lots.append(lot)
            yield pdf.assign(lot=lots)

    def ask(batches):
        for pdf in batches:
            for lot, part in pdf.groupby("lot"):
                tokens = _tokens(part["text"])[0]
                grams = np.unique(np.concatenate([tokens, _pairs(tokens)]))
                parts = _by_segment(grams, segments)
                yield pd.DataFrame({"segment": [i for i, _ in parts], "share": lot % shares, "lot": lot, "grams": [grams[p].tobytes() for _, p in parts]})

    def probe(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        bits = np.frombuffer(found["bits"].iloc[0] if len(found) else b"\0", np.uint8)
        levels = []
        for block in asked["grams"]:
            grams = np.frombuffer(block, np.uint64)
            levels.append(_levels(grams, bits, np.zeros(len(grams), np.int64), np.full(len(grams), 8 * len(bits))).astype(np.uint8).tobytes())
        return asked[["lot", "grams"]].assign(levels=levels)

    def score(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        grams, level = np.frombuffer(b"".join(found["grams"]), np.uint64), np.frombuffer(b"".join(found["levels"]), np.uint8)
        order = np.argsort(grams)
        grams, counts = grams[order], _middle(level[order].astype(np.int64))
        made = words.value.score(part["text"], lambda asked: counts[np.searchsorted(grams, asked)])
        return made.assign(_row=part["_row"].to_numpy())

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = size // (segments * LOT_BYTES) + 1  # texts may be many more than those of the training
    lots = texts.mapInPandas(deal, "_row long, text string, lot long")
    answers = (lots.mapInPandas(ask, "segment int, share int, lot long, grams binary").groupBy("segment", "share")
               .cogroup(held.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).groupBy("segment", F.col("share").cast("int")))
               .applyInPandas(probe, "lot long, grams binary, levels binary"))
    return lots.groupBy("lot").cogroup(answers.groupBy("lot")).applyInPandas(score, f"_row long, {SCORES}")


def score_documents(documents: DataFrame, training: DataFrame, text: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The columns of ``documents`` but ``text``, with ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (exact smoothed unigram score) and ``score`` (log10 probability under word pairs
    from the filter). Null texts are empty: they have the end as their only token. Columns of these
    names are replaced; every row gives one row. Without training rows all tokens are unknown. A filter of
    more than ``broadcast_bytes`` isn't sent to the workers."""
    source = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    texts = training.select(F.col(text).alias("text"))
    words = count_words(texts).checkpoint()
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") * COUNTED >= total).orderBy("gram").toPandas()
    grams, counts = common["gram"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    grams, counts = (np.append(x[order], last) for x, last in ((grams, np.uint64(2**64 - 1)), (counts, 0)))
    whole = total + 0.5 * (different + 1)
    segments = max(LEAST_SEGMENTS, total // SEGMENT_TOKENS)
    held = filter_segments(texts, segments).checkpoint()
    context = documents.sparkSession.sparkContext
    known = context.broadcast(_Words(grams, counts, whole))
    numbered = source.withColumn("_row", F.monotonically_increasing_id())

    if (held.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= broadcast_bytes:
        model = context.broadcast(_collected(held, segments))

        @F.pandas_udf(SCORES)
        def score(column: pd.Series) -> pd.DataFrame:
            return pd.concat([known.value.score(column.iloc[i:i + SLICE], model.value.counts) for i in range(0, len(column), SLICE)])

        scored = numbered.withColumn("_s", score(F.col(text))).drop(text).checkpoint()
    else:
        stored = numbered.checkpoint()
        found = _scores_at_segments(stored.select("_row", F.col(text).alias("text")), held, segments, known)
        scored = stored.drop(text).join(found.select("_row", F.struct(*[c for c in found.columns if c != "_row"]).alias("_s")), "_row").checkpoint()
    part = lambda n: F.log10((n + 0.5) / F.lit(float(whole)))
    rest = (scored.select("_row", F.explode("_s.rare").alias("gram")).join(words, "gram", "left")
            .groupBy("_row").agg(F.count("n").alias("_known"), F.sum(part(F.coalesce("n", F.lit(0)))).alias("_base")))
    return scored.join(rest, "_row", "left").select(
        *[c for c in source.columns if c != text], "_s.n_tokens",
        (F.col("_s.known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("_s.base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), "_s.score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learnt from those outside the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    documents = read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    found = score_documents(documents, documents.where("not held_out"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
