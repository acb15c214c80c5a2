"""Quality of texts, learnt from trusted good ones and unlabelled ones.

Nobody labels bad web text, so the classifier sees only positives and a mixture. It minimises the
non-negative unbiased risk: what the mixture costs as negatives, less the share of that which its good texts
cause, and never below zero. The share of good texts in the mixture, the class prior, is estimated
first. The features are about form, not language: pairs of kinds of characters, and words that repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.words import word_hashes
from wattline.sources.tables import read_table

KINDS = ("\n", " \t", "0123456789", ".", ",;:", "!?", "-'\"()[]«»")  # then lower case, upper case, other letters, anything else
N_KINDS = len(KINDS) + 4
LAGS = (1, 2, 3)
SIZE = N_KINDS**2 + len(LAGS)
SLICE = 1_000_000  # characters looked up at a time


@dataclass
class QualityModel:
    """``score = sigmoid(features · weights + bias)``; ``prior``: estimated share of good texts."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@cache
def _kinds() -> np.ndarray:
    def kind(c: str) -> int:
        other = 0 if c.islower() else 1 if c.isupper() else 2 if c.isalpha() else 3
        return next((i for i, own in enumerate(KINDS) if c in own), len(KINDS) + other)

    return np.fromiter((kind(chr(c)) for c in range(0x110000)), np.uint8, 0x110000)


def form_features(text: str | None) -> np.ndarray:
    """Roots of the shares of each pair of neighbouring kinds of characters, and of the words equal to the one, two or
    three words before. All zero without text."""
    text = text or ""
    pairs = np.zeros(N_KINDS**2)
    for at in range(0, len(text), SLICE):
        kinds = _kinds()[np.frombuffer(text[max(0, at - 1):at + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        pairs += np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2)
    words = word_hashes(text)
    again = [np.count_nonzero(words[lag:] == words[:-lag]) / len(words) if len(words) > lag else 0.0 for lag in LAGS]
    return np.sqrt(np.r_[pairs / max(1, len(text) - 1), again]).astype(np.float32)


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps (Adam) on the logistic loss. Without a prior, good texts are told from the
    mixture; with one, the non-negative unbiased risk is minimised."""
    rows = np.c_[np.r_[good, mixed], np.ones(len(good) + len(mixed))].astype(np.float64)
    n, at = len(good), np.zeros(rows.shape[1])
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        margin = rows @ at
        as_good, as_bad = _sigmoid(margin) - 1, _sigmoid(margin)  # slopes of the loss for either label
        towards_good = rows[:n].T @ as_good[:n] / n
        mixed_bad = rows[n:].T @ as_bad[n:] / len(mixed)
        if prior is None:
            slope = towards_good + mixed_bad
        else:
            good_bad = prior * (rows[:n].T @ as_bad[:n]) / n
            loss = np.logaddexp(0, margin)
            bad_risk = loss[n:].mean() - prior * loss[:n].mean()
            slope = prior * towards_good + mixed_bad - good_bad if bad_risk >= 0 else good_bad - mixed_bad
        slope += 1e-4 * np.r_[at[:-1], 0]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        at -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return at[:-1], float(at[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in ``mixed``. Above any threshold of a score, the mixture holds at least its
    good texts' part; the threshold that leaves out most others bounds the share best. Only thresholds that keep half of
    the good texts count, so that chance matters little."""
    weights, bias = _fit(good, mixed, None)
    above = np.sort(good @ weights + bias)
    cuts = above[: len(above) // 2 + 1]
    kept_good = 1 - np.arange(len(cuts)) / len(above)
    kept_mixed = 1 - np.searchsorted(np.sort(mixed @ weights + bias), cuts) / len(mixed)
    return float(np.clip((kept_mixed / kept_good).min(), 0.01, 0.99))


def _sample(texts: DataFrame) -> np.ndarray:
    """Features of the rows of ``text``, computed where they lie; the caller bounds their number."""
    def count(batches):
        for pdf in batches:
            yield pd.DataFrame({"features": [form_features(t).tobytes() for t in pdf["text"]]})

    found = texts.select("text").mapInPandas(count, "features binary").toPandas()["features"]
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, SIZE)


def fit_quality(trusted: DataFrame, unlabelled: DataFrame, prior: float | None = None, text: str = "text") -> QualityModel:
    """Fit on the texts of two bounded samples (see :func:`spread_sample`); only features of fixed size reach the driver.
    Null texts aren't used. If either sample is empty, every text scores 0.5."""
    good, mixed = (_sample(t.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))) for t in (trusted, unlabelled))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(SIZE), 0.0, 0.5)
    prior = estimate_prior(good, mixed) if prior is None else prior
    return QualityModel(*_fit(good, mixed, prior), prior)


def spread_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their key; all, if there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < int(share * 1_000_000))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the chance from 0 to 1 that a whole text is good; a column of that name is
    replaced. Null and empty texts score alike. Every row gives one row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(shared.value.scores(form_features(t))) for t in texts], dtype="float64")

    return documents.withColumn("score", score(F.col(text)))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3, rows: int = 8000) -> DataFrame:
    """Quality of every document, from at most about ``rows`` documents labelled good and as many unlabelled ones. A
    fifth of all documents is held out, and no label of theirs is used."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    good = read_table(spark, root, "labels").where((F.col("quality") == 1) & ~held_out).select("doc_id").distinct()
    trusted = documents.join(F.broadcast(spread_sample(good, "doc_id", rows)), "doc_id", "left_semi")
    model = fit_quality(trusted, spread_sample(documents.where(~held_out), "doc_id", rows))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
