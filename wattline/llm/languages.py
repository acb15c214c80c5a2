"""Language identification: nearest centroid over TF-IDF weighted character n-grams.

A bounded sample of labelled rows is turned into hashed 2- and 3-gram counts on the executors. The
model holds several clustered centroids per language, so that a language written in different
styles is not squeezed into one mean. Every whole text is then compared with all centroids by
cosine. A text is rejected when it is less than half as near as any training text of that language,
measured against what its length allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

BUCKETS = 4096
SLICE = 1_000_000  # characters counted at a time, so a huge text needs little memory
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``centroids`` (unit rows), the language of each, the inverse document frequencies, and the
    least cosine, as a share of the expected one, that is still accepted for each centroid."""

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the 2- and 3-grams of letters in the whole text, with each run of other
    characters as one space; None for a text that has no letter."""
    total, found = np.zeros(BUCKETS), False
    for at in range(0, len(text or ""), SLICE):
        piece = text[max(0, at - 2):at + SLICE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        found = True
        kept = letter | np.r_[True, letter[:-1]]
        codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
        codes = np.r_[np.uint64(32), codes, np.uint64(32)]
        pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        triples = pairs[:-1] * np.uint64(0xD6E8FEB86659FD93) + codes[2:] * np.uint64(0xA0761D6478BD642F)
        for grams in (pairs, triples):
            total += np.bincount((grams >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
    return total if found else None


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _expected(sizes: np.ndarray) -> np.ndarray:
    """How near to a centroid a text with so many n-grams can come: short texts show few of a
    language's n-grams, so their cosine is low however typical they are."""
    return np.sqrt(sizes / (sizes + 200))


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centre is the mean's nearest row, each next one the row that is
    furthest from the centres chosen so far."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centres = rows[chosen]
    for _ in range(rounds):
        near = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  rows_per_language: int = 600, centroids: int = 4) -> LanguageModel:
    """Fit on about ``rows_per_language`` rows of each language, chosen by a hash of ``key``. Only
    their fixed-size counts reach the driver. Rows without label or letters are not used; if no others are left, the model knows no
    language and rejects every text."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = usable.groupBy("lang").count()
    share = F.lit(float(rows_per_language)) / F.col("count")
    place = (F.xxhash64("key") % 1_000_000 + 1_000_000) % 1_000_000 / 1e6
    chosen = usable.join(F.broadcast(sizes), "lang").where(place < share).select("lang", "text")

    def count(batches):
        for pdf in batches:
            counted = [(x, c) for x, c in zip(pdf["lang"], map(ngram_counts, pdf["text"])) if c is not None]
            yield pd.DataFrame({"lang": [x for x, _ in counted], "counts": [c.astype(np.float32).tobytes() for _, c in counted]})

    sample = chosen.mapInPandas(count, "lang string, counts binary").toPandas()
    if sample.empty:
        return LanguageModel(np.array([], object), np.zeros((0, BUCKETS)), np.ones(BUCKETS), np.array([]))
    names, counts = sample["lang"].to_numpy(), np.stack([np.frombuffer(c, np.float32) for c in sample.pop("counts")])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    expected = _expected(counts.sum(axis=1))
    centres, languages, floors = [], [], []
    for name in sorted(set(names)):
        own = _unit(counts[names == name] * idf)  # one language at a time: the rows of all take much memory
        found = _clusters(own, centroids)
        centres.append(found)
        languages += [name] * len(found)
        floors += [float(((own @ found.T).max(axis=1) / expected[names == name]).min()) / 2] * len(found)
    return LanguageModel(np.array(languages, object), np.concatenate(centres), idf, np.array(floors))


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and
    ``rejected``. A null text, or one without letters, is ``und`` with score 0 and is rejected.
    Rejection leaves the nearest language in ``lang_pred``. Equal scores take the language that
    sorts first. Columns of these names are replaced; every row gives one row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        out = []
        for whole in texts:
            counts = ngram_counts(whole)
            if counts is None or not len(m.languages):
                out.append((UNKNOWN, 0.0, True))
                continue
            row = counts * m.idf
            cosines = m.centroids @ (row / np.linalg.norm(row))
            best = int(np.argmax(cosines))
            near = float(min(1.0, max(0.0, cosines[best])))
            out.append((m.languages[best], near, bool(near < m.floors[best] * _expected(counts.sum()))))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    found = documents.drop("lang_pred", "score", "rejected").withColumn("_language", nearest(F.col(text)))
    return found.select("*", "_language.*").drop("_language")


def held_out(key: str = "doc_id"):
    """Whether a row is kept from training: a quarter of all keys, by checksum."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that has seen none of the held-out quarter."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~F.coalesce(held_out(), F.lit(False))))
    found = predict_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
