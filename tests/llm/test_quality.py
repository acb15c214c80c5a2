"""Quality from trusted good texts and a mixture. All texts here are made up for the tests."""

import random

import numpy as np

from wattline.llm import quality

WORDS = "the a river runs past old stone houses while people walk along quiet water and talk about work".split()


def good(n):
    lines = [" ".join(random.choices(WORDS, k=random.randint(4, 12))).capitalize() + "." for _ in range(n)]
    return " ".join(lines)


def bad(n):
    words = random.choices(WORDS, k=6 * n)
    return random.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(w + "***" for w in words), " ".join(w for w in words for _ in "123456")])


def table(spark, texts):
    return spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "key long, text string, score double")


def test_unlabelled_texts_teach_what_is_bad(spark):
    random.seed(7)
    trusted = table(spark, [good(random.randint(1, 20)) for _ in range(300)] + [None])
    mixture = table(spark, [good(random.randint(1, 20)) if i % 10 < 7 else bad(random.randint(1, 20)) for i in range(1000)])
    model = quality.fit_quality(trusted, mixture)
    assert 0.6 < model.prior < 0.75
    fresh = [good(8) for _ in range(200)] + [bad(8) for _ in range(200)]
    odd = [None, "", " \n", "é漢\U0001F600", good(20_000), "!" * 3_000_000]
    scored = quality.score_quality(table(spark, fresh + odd), model).orderBy("key").collect()
    assert scored[0].asDict().keys() == {"key", "text", "score"} and len(scored) == len(fresh) + len(odd)
    scores = np.array([r.score for r in scored])
    assert ((scores >= 0) & (scores <= 1)).all() and scores[400] == scores[401]
    assert (scores[:200] > 0.5).mean() > 0.98 and (scores[200:400] < 0.5).mean() > 0.98
    assert scores[404] > 0.5 > scores[405]


def test_nothing_to_learn_from_gives_even_chances(spark):
    nothing, some = table(spark, ["x"]).limit(0), table(spark, ["A text."])
    for trusted, mixture in ((nothing, some), (some, nothing)):
        model = quality.fit_quality(trusted, mixture)
        assert [r.score for r in quality.score_quality(some, model).collect()] == [0.5]
    assert quality.score_quality(nothing, model).count() == 0


def test_samples_are_bounded(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    assert 800 < quality.spread_sample(rows, "key", 1000).count() < 1200
    assert quality.spread_sample(rows, "key", 50_000).count() == 20_000
