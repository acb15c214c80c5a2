import random

import numpy as np
import pytest

import wattline.llm.repeated_spans as repeated_spans_module
from wattline.llm.repeated_spans import CONTEXT, LENGTH, earlier_strings, remove_spans, repeated_spans, shared_anchor_filter


def brute_force(rows):
    """Bytes that stay, by looking every string up among those of smaller keys."""
    out = []
    for key, text in rows:
        data, gone = (text or "").encode(), set()
        earlier = [t.encode() for k, t in rows if t and k is not None and key is not None and k < key]
        for at in range(len(data) - LENGTH + 1 if key is not None else 0):
            if any(data[at:at + LENGTH] in other for other in earlier):
                gone.update(range(at, at + LENGTH))
        out.append((key, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out, key=str)


def test_equals_a_search_for_every_string(spark):
    random.seed(5)
    line = lambda n: "".join(random.choice("ab cdé\0") for _ in range(n))
    shared, tail = line(70), line(55)
    rows = [(1, line(90) + shared), (2, shared + line(60) + tail), (3, line(20) + shared[:52] + "x" + tail), (4, tail), (5, tail),
            (6, "a" * 300), (7, "b" + "a" * 120), (8, None), (9, ""), (10, "short"), (None, shared), (11, shared + "\0" * 60),
            (12, "\0" * 55), (13, line(40) + shared[:49]), (14, shared), (14, tail + shared)]
    documents = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, spans string")
    found = remove_spans(documents, repeated_spans(documents)).collect()
    assert sorted(((r.doc_id, bytes(r.kept)) for r in found), key=str) == brute_force(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_contexts_of_a_common_passage_are_dealt_over_tasks(spark):
    random.seed(7)
    line = lambda n: "".join(random.choice("abcdefgh é") for _ in range(n))
    passage = line(60)
    rows = [(i - 20, line(90) + passage + line(90)) for i in range(60)] + [(70, "a" * 300), (71, "a" * 90), (72, passage[:50]), (72, passage), (73, passage[3:] + line(9))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert len(shared_anchor_filter(documents, 40)[1]) > 0 and len(shared_anchor_filter(documents)[1]) == 0
    for common in (1, 40):
        found = remove_spans(documents, repeated_spans(documents, common=common)).collect()
        assert sorted(((r.doc_id, bytes(r.kept)) for r in found), key=str) == brute_force(rows)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert remove_spans(documents, repeated_spans(documents)).count() == 0


@pytest.mark.parametrize("factor", [repeated_spans_module._FACTOR, 1])  # with 1, permuted bytes have one hash
def test_suffixes_are_sorted_right_in_spite_of_collisions(monkeypatch, factor):
    monkeypatch.setattr(repeated_spans_module, "_FACTOR", factor)
    rng = np.random.RandomState(1)
    for rows in (1, 2, 60, 300):
        passages = rng.randint(0, 2, (5, CONTEXT + 2))
        contexts = (passages[rng.randint(0, 5, rows)] ^ (rng.rand(rows, CONTEXT + 2) < 0.02)).astype(np.uint8)
        contexts[:, -2:] = 0
        keys, groups = rng.randint(-5, 60, rows), np.sort(rng.randint(0, 4, rows))
        found, least = earlier_strings(contexts, keys, groups), {}
        strings = [[(g, o, c[o:o + LENGTH].tobytes()) for o in range(found.shape[1])] for g, c in zip(groups, contexts)]
        for key, line in zip(keys, strings):
            for string in line:
                least[string] = min(key, least.get(string, key))
        assert found.tolist() == [[bool(least[string] < key) for string in line] for key, line in zip(keys, strings)]


def test_anchor_filter_grows_with_the_texts(spark, monkeypatch):
    random.seed(3)
    line = lambda n: "".join(random.choice("abcdefgh é") for _ in range(n))
    passage = line(200)
    rows = [(i, line(90) + passage[i:] + line(90)) for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = [len(shared_anchor_filter(documents, doublings=n)[0]) for n in (0, 2)]
    assert sizes[1] == 4 * sizes[0]
    monkeypatch.setattr(repeated_spans_module, "FILTER_BYTES", 1000)
    found = remove_spans(documents, repeated_spans(documents)).collect()
    assert sorted(((r.doc_id, bytes(r.kept)) for r in found), key=str) == brute_force(rows)
