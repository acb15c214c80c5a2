"""Turns raw documents into tokenised training text, stage by stage.

Each stage takes (spark, documents, root), where ``root`` is the folder of the landed tables, and
returns the documents it keeps with all their columns; the last one returns the encoded documents.
Every stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, contamination, languages, near_duplicates, secrets
from wattline.session import run_folder
from wattline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that their labels teach; text without letters, or unlike
    all of these languages, goes."""
    model = languages.fit_languages(documents)
    return languages.predict_languages(documents, model).where("not rejected").select(*documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return near_duplicates.without_near_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_leaks(documents, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """All documents, with live-looking secrets masked in the text."""
    return secrets.mask_live_secrets(documents)


def encode(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the columns that describe it."""
    spec = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_documents(documents, spec).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the landed documents; intermediate tables go to a fresh folder below the
    session's output folder."""
    folder = run_folder(spark, "corpus")
    documents = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
