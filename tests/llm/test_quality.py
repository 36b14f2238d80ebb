import random

import numpy as np

from effectlab.llm.quality import grade, keep_good, ratings_from_labels, train


def _documents(n):
    """Made-up texts of three grades: shouted or repeated ones, ones with insults, and plain ones."""
    rng = random.Random(n)
    for i in range(n):
        words = ["".join(rng.choice(["ba", "ko", "li", "mu"]) for _ in range(rng.randrange(1, 6))) for _ in range(rng.choice([15, 100, 900]))]
        level = rng.choice([0, 1, 2, 2])
        if level == 0:
            words = rng.choice([[w.upper() + "!!" for w in words], words[:2] * 50])
        elif level == 1:
            words[rng.randrange(len(words))] = rng.choice(["fool", "rascal"])
        yield i, " ".join(words), level


def test_grades_of_unseen_documents(spark):
    rows = list(_documents(1500))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, keep string").repartition(3)
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i % 3] + [(None, 2), (4, None), (99_999, 0)], "doc_id long, grade int")
    model = train(docs, ratings)
    got = {r["doc_id"]: r for r in grade(docs, model).collect()}
    unseen = [(got[i], g) for i, _, g in rows if i % 3 == 0]
    assert sum(r["keep"] == (g == 2) for r, g in unseen) >= 0.97 * len(unseen)
    mean = [sum(r["expected_grade"] for r, g in unseen if g == k) / sum(g == k for _, g in unseen) for k in range(3)]
    assert mean == sorted(mean) and all(0 <= r["p_top"] <= r["expected_grade"] <= 2 for r, _ in unseen)
    assert sorted(r["doc_id"] for r in keep_good(docs, model).collect()) == sorted(i for i, r in got.items() if r["keep"])
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert grade(odd, model).count() == 3 and grade(odd.limit(0), model).count() == 0


def test_a_repeated_document_is_learned_once(spark):
    rows = list(_documents(200))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, grade int")
    once, often = train(docs, ratings), train(docs.union(docs.filter("doc_id < 3").crossJoin(spark.range(300)).drop("id")), ratings)
    assert all(np.array_equal(a, b) for a, b in zip(once, often, strict=True))


def test_without_ratings_all_is_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    model = train(docs, ratings_from_labels(labels))
    assert model is None and keep_good(docs, model).count() == 2
    assert [r["keep"] for r in grade(docs, model).collect()] == [True, True]
