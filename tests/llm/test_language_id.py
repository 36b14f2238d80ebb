import random

import pytest

from effectlab.llm.language_id import _sample, held_out_languages, predict, train

WORDS = {"en": "the of and that with this from which there their", "de": "der die und nicht schön eine über werden auch zwischen",
         "fr": "le la et que dans être était avec où français", "ru": "и в не на что быть этот который очень все"}


def _documents(n):
    rng = random.Random(n)
    for i in range(n):
        lang = rng.choice(list(WORDS))
        yield i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.choice([4, 30, 200]))).capitalize() + ".", lang


def test_held_out_documents_are_told_apart(spark):
    rows = [*_documents(600), (5, None, "en"), (None, "123 ...", "de"), (7, "", None), (8, "the of and that with this from which", None), (2, "🙂 это", "ru")]
    got = held_out_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)).collect()
    truth = {i: lang for i, _, lang in rows[:600]}
    assert len(got) == len(rows)
    held = [r for r in got if r["held_out"] and r["doc_id"] > 8]
    assert len(held) > 100 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert sum(r["lang_pred"] == "und" for r in got) == 3
    assert all(0 <= r["score"] <= 1 for r in got)


def test_signs_above_the_basic_plane(spark):
    model = train(spark.createDataFrame([(t, lang) for _, t, lang in _documents(100)], "text string, lang string"))
    rows = [(1, "🙂🙃 12 👍!"), (2, "🙂"), (3, "𠀀𠀁")]  # the last has letters
    got = {r["doc_id"]: r for r in predict(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (1, 2)] == [("und", 0.0)] * 2 and got[3]["lang_pred"] != "und"


def test_copies_take_one_place_in_the_sample(spark):
    rows = [(f"text {i}", lang) for i in range(40) for lang in "ab"] * 20
    got = _sample(spark.createDataFrame(rows, "text string, lang string").repartition(3), 30).collect()
    assert len(got) == len(set(got)) == 60 and {r["lang"] for r in got} == {"a", "b"}


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert train(df) is None
    assert [tuple(r) for r in predict(df.select("doc_id", "text"), None).collect()] == [(1, "und", 0.0)]
    assert held_out_languages(df.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 3_000_000])
def test_one_language_and_long_texts(spark, length):
    df = spark.createDataFrame([(1, "a" * length, "x")], "doc_id long, text string, lang string")
    assert held_out_languages(df).first()["lang_pred"] == "x"
