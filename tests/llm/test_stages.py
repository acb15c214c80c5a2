"""The stages of the corpus pipeline, one by one. All texts are made up for the tests; the credential among them is, too."""

import os
import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t, lang in rows], COLUMNS)


def kept(frame):
    return sorted((r.doc_id if r.doc_id is not None else -1) for r in frame.collect())


def test_languages_that_nobody_taught_go(spark):
    random.seed(1)
    words = {"aa": "river stone old water house quiet".split(), "bb": "žlutý kůň příliš úpěl ďábelské ódy".split()}
    rows = [(i, " ".join(random.choices(words[lang], k=60)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    table = documents(spark, [*rows, (90, None, "aa"), (91, "123 456", None), (92, "漢字仮名交文" * 20, None)])
    assert kept(corpus_pipeline.keep_known_languages(spark, table, "")) == list(range(40))
    unlabelled = documents(spark, [(1, "some text", None)])
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 0


def test_one_row_of_each_group_stays(spark):
    random.seed(2)
    text = lambda: " ".join(random.choices("abcdefghijklmnopqrstuvw", k=80))
    first, other, nobody = text(), text(), text()
    near = first + " extra"
    table = documents(spark, [(5, first, "x"), (3, near, "x"), (3, near, "x"), (3, first, "x"), (7, other, "x"), (None, other, "x"), (None, nobody, "x"),
                              (None, nobody, "x"), (8, "", "x"), (9, None, "x"), (9, None, "x")])
    found = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert found.columns == table.columns and kept(found) == [-1, 3, 7, 8, 9, 9]


def test_benchmark_passages_go(spark, tmp_path):
    random.seed(3)
    item = "".join(random.choices("abcdefgh ij", k=200))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = documents(spark, [(1, f"before {item} after", "x"), (2, "clean", "x"), (3, None, "x")])
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path))) == [2, 3]


def test_secrets_are_masked_and_all_rows_stay(spark):
    table = documents(spark, [(1, "password = abcdefgh12345", "x"), (2, "clean", "x"), (3, None, "x")])
    found = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, table, "").collect()}
    assert found == {1: "[secret]", 2: "clean", 3: None}


def test_tokens_of_whole_texts(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = documents(spark, [(1, "Some text, twice. Some text.", "x"), (2, None, "x")])
    assert {r.doc_id: r.n_tokens for r in corpus_pipeline.encode(spark, table, "").collect()} == {
        1: len(whole.encode("Some text, twice. Some text.", add_special_tokens=False).ids), 2: 0}


@pytest.mark.parametrize("rows", [[], [(1, "text", None)]], ids=["empty", "unlabelled"])
def test_the_pipeline_takes_tables_without_anything_to_learn(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
