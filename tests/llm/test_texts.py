"""Whole-text operators against plain versions, on small made-up rows with odd ones among them."""

import os
import random
import re
from math import log10

import numpy as np

from wattline.llm import bpe, contamination, language_model, languages, licences, near_duplicates, neighbours, secrets, shards

ODD = [(100, None), (101, ""), (102, " \n\t"), (None, "alpha beta gamma delta epsilon"), (103, "é漢\U0001F600 İ" * 50), (103, "é漢\U0001F600 İ" * 50)]


def table(spark, rows):
    """Rows with further columns whose names clash with those of the results."""
    return spark.createDataFrame([(k, t, "s%d" % (i % 3), "x", 1.0) for i, (k, t) in enumerate(rows)],
                                 "doc_id long, text string, source string, labels string, score double")


def test_secrets_are_told_apart_by_owners(spark):
    # The credentials below are made up for this test.
    copied, live = "abcdef0123456789" * 3, "0123456789fedcba" * 2
    rows = [(1, f'x token = "{copied}"'), (2, f"é {copied}"), (3, f"PASSWORD: {live}!"), (4, "secret: token: abcdefghijk"), *ODD]
    documents = table(spark, rows)
    found = {r.doc_id: r.secrets for r in secrets.with_secrets(documents).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in found[1]] == [("assign", 2, 59, False), ("hex", 11, 59, False)]
    assert [(s.kind, s.start, s.end, s.live) for s in found[3]] == [("assign", 0, 42, True), ("hex", 10, 42, True)]
    assert found[4] == [] and found[100] == []
    masked = secrets.mask_live_secrets(documents)
    assert masked.columns == documents.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[3] == "[secret]!" and texts[1] == rows[0][1] and texts[100] is None


def test_chunked_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, spec = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    random.seed(1)
    pool = "aB '\n\té́̀İΣς漢09ｱ각😀<|\x85 .,'sd't"
    rows = [(i, "".join(random.choices(pool, k=random.choice([5, 60, 4000])))) for i in range(60)]
    rows += [(200, "a" * 5000), (201, "<|endoftext|> a<|startoftext|>b"), *ODD]
    encoded = bpe.encode_documents(table(spark, rows), spec)
    got = encoded.select("text", "token_ids", bpe.decode_ids(encoded.token_ids, spec).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = whole.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.back == whole.decode(ids, skip_special_tokens=False)


def test_leaks_are_found_with_few_edits(spark):
    random.seed(2)
    item = "".join(random.choices("abcdefgh ij", k=200))
    edited = item[:50] + "X" + item[51:120] + item[122:]
    spoilt = "".join(c if i % 6 else "Z" for i, c in enumerate(item))
    rows = [(1, "before " + item.upper() + " after"), (2, edited), (3, spoilt), (4, item[:90]), (5, "y" * 3000 + edited + " " + item), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    documents = table(spark, rows)
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_leaks(documents, benchmark).where("edits = 0").collect()}
    assert found == {(1, 7): 0, (5, 7): 0}
    assert contamination.find_leaks(documents, benchmark).where("doc_id = 2").first().edits == 3
    clean = contamination.without_leaks(documents, benchmark)
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 3, 4, 100, 101, 102, 103, 103]
    assert contamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_near_duplicate_groups_equal_an_exact_comparison(spark):
    random.seed(3)
    base = [random.choices("abcdefghijklmnop", k=60) for _ in range(5)]
    rows = []
    for i in range(90):
        words = list(base[i % 5])
        for _ in range(random.choice([0, 0, 1, 1, 2, 4])):
            words[random.randrange(60)] = str(random.random())
        rows.append((i, " ".join(words)))
    rows += [(90, "one two"), (91, "ONE  two"), (92, "one"), *ODD]
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for k, t in rows}
    label = {k: k for k in sets if k is not None}
    for _ in range(9):
        for a in label:
            for b in label:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicate_groups(table(spark, rows), words=3, percent=85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == label
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_rows_of_one_key_are_compared_by_their_own_texts(spark):
    first, second = ([f"{name}{i}" for i in range(80)] for name in "pq")
    rows = [(5, " ".join(first)), (5, " ".join(second)), (7, " ".join([*second[:-1], "other"])), (None, " ".join(first[:-1])),
            (None, " ".join(f"r{i}" for i in range(40))), (None, " ".join(f"r{i}" for i in range(41)))]
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]


def test_languages_of_held_out_texts(spark):
    random.seed(4)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "zw"]}
    rows = [(i, " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(30)), lang) for i in range(120) for lang in sounds]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(labelled.where("doc_id % 4 <> 2"))
    held = languages.predict_languages(labelled.where("doc_id % 4 = 2"), model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 < r.score <= 1 for r in held)
    odd = {r.doc_id: r for r in languages.predict_languages(table(spark, ODD), model).collect()}
    assert [odd[k].lang_pred for k in (100, 101, 102)] == ["und"] * 3 and odd[100].rejected and odd[103].rejected


def test_licence_expressions_and_phrases():
    assert licences.evaluate_expression("(MIT AND GPL-3.0-only) OR CC-BY-NC-4.0") == ({"mit", "gpl", "cc-by-nc"}, 0.4)
    assert licences.evaluate_expression("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, 0.4)
    assert licences.evaluate_expression("MIT OR") == ({"mit"}, 1.0) and licences.evaluate_expression("(") is None
    assert licences.scan_text("All rights\nreserved. CC-BY cc by") == (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 0.0)
    assert licences.scan_text(None) == licences.scan_text("") == (0, 0, None, None, "", "", 0.0)
    assert licences.scan_text("# SPDX-License-Identifier: MIT OR Apache-2.0")[5:] == ("apache,mit", 1.0)


def test_licence_columns_replace_clashing_ones(spark):
    found = licences.with_licences(table(spark, ODD))
    assert found.count() == len(ODD) and found.where("labels = ''").count() == len(ODD)


def test_unigram_scores_are_exact(spark):
    random.seed(6)
    rows = [(i, " ".join(random.choices(["the", "of", "Tree", "x%d" % i], k=20))) for i in range(40)] + ODD
    documents = table(spark, rows)
    training = documents.where("doc_id < 30")
    tokens = lambda t: [*re.split(r"[ \t-\r]+", t.lower().strip(" \t\n")), None] if (t or "").strip(" \t\n") else [None]
    learnt = [w for k, t in rows if k is not None and k < 30 for w in tokens(t)]
    whole = len(learnt) + 0.5 * (len(set(learnt)) + 1)
    found = language_model.score_documents(documents, training).collect()
    assert len(found) == len(rows) and all(r.score < 0 and r.train_tokens == len(learnt) for r in found)
    got = {r.doc_id: r.base_score for r in found}
    for k, t in rows:
        assert abs(got[k] - sum(log10((learnt.count(w) + 0.5) / whole) for w in tokens(t))) < 1e-9


def test_all_word_pairs_count(spark):
    filler = [(i, " ".join("w%d" % (j % 50) for j in range(5000))) for i in range(60)]
    rows = [*filler, (900, "rare pair"), (901, "rare pair"), (902, "rare"), (903, "pair")]
    documents = table(spark, [(1, "rare pair"), (2, "pair rare"), *ODD])
    found = {r.doc_id: r for r in language_model.score_documents(documents, table(spark, rows)).collect()}
    assert abs(found[1].base_score - found[2].base_score) < 1e-9 and found[1].score > found[2].score + 1


def test_scores_do_not_depend_on_where_the_filter_is(spark):
    random.seed(9)
    rows = [(i, " ".join(random.choices(["the", "of", "tree"] + ["x%d" % j for j in range(3000)], k=400))) for i in range(100)] + ODD
    documents = table(spark, rows)
    sent, kept = (sorted(language_model.score_documents(documents, documents.where("doc_id < 70"), **limit).collect(), key=str)
                  for limit in ({}, {"broadcast_bytes": 0}))
    assert len(sent) == len(rows) and sent == kept


def test_filter_holds_every_counted_gram(spark):
    texts = spark.createDataFrame([(" ".join("n%d" % j for j in range(i, i + 20_000)),) for i in range(0, 200_000, 20_000)], "text string")
    model = language_model._collected(language_model.filter_segments(texts, 3), 3)
    tokens = language_model.word_hashes(" ".join("n%d" % j for j in range(200_000)))
    assert (model.counts(tokens) >= 1).all() and len(model.bits) > 200_000 * 2 * language_model.BITS_PER_MARK // 8
    unseen = language_model.word_hashes(" ".join("u%d" % j for j in range(10_000)))
    assert (model.counts(unseen) > 0).mean() < 0.04


def test_neighbours_against_all_pairs(spark):
    random = np.random.RandomState(8)
    points = random.randn(600, 8) * random.rand(600, 1)
    points[100:140] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = neighbours.nearest_neighbours(vectors, vectors.where("key % 20 = 0"), 10).collect()
    assert len(found) == 300
    hits = 0
    for q in range(0, 600, 20):
        score = (points * points[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(abs(score[i] - s) < 1e-12 for _, i, s in mine)
        hits += len(set(best) & {i for _, i, _ in mine})
    assert hits >= 0.9 * 300
    few = neighbours.nearest_neighbours(vectors.where("key < 4"), vectors.where("key < 4"), 10)
    assert few.count() == 12 and neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id").unionAll(spark.createDataFrame([(None,), (None,), (5,)], "doc_id long"))
    few, more = (shards.assign_shards(rows, "doc_id", n) for n in (9, 10))
    both = few.where("doc_id > 5").join(more.withColumnRenamed("shard", "grown").drop("slot"), "doc_id").collect()
    moved = [r for r in both if r.shard != r.grown]
    assert all(r.grown == 9 for r in moved) and 200 < len(moved) < 400
    for shard in range(9):
        slots = sorted(r.slot for r in few.where(f"shard = {shard}").collect())
        assert slots == list(range(len(slots))) and 230 < len(slots) < 440
