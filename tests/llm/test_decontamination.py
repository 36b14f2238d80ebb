import random
import re

from effectlab.llm.decontamination import leaked_items


def _set(text, run=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + run]) for i in range(max(1, len(words) - run + 1))} if words else set()


def _run(item):
    words = len(re.findall(r"[^\W_]+", item or ""))
    return words if 1 < words < 5 else 5


def test_items_in_long_documents_equal_a_plain_search(spark):
    # made-up texts: items of every size, whole, cut or with changed words in documents of up to 20,000 words
    rng = random.Random(1)
    some = lambda n: [f"W{rng.randrange(5000)}" for _ in range(n)]
    items = [some(n) for n in (1, 2, 3, 5, 6, 9, 15, 30, 60, 200, 1000)]
    docs = []
    for i in range(120):
        item = list(rng.choice(items))
        for _ in range(rng.randrange(4)):
            item[rng.randrange(len(item))] = "changed"
        item = item[rng.randrange(1 + len(item) // 6):]
        around = some(rng.choice([0, 10, 300, 20_000 if i % 20 == 0 else 50]))
        at = rng.randrange(len(around) + 1)
        docs.append((i, rng.choice([" ", ", ", " *** "]).join(around[:at] + item + around[at:])))
    docs += [(200, None), (201, ""), (None, " ".join(items[7])), (5, docs[5][1])]
    items = [*enumerate(" ".join(i).lower() for i in items), (50, None), (51, " "), (3, " ".join(items[3]).lower())]
    got = leaked_items(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int").repartition(4),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(d, i): len(_set(t, _run(s)) & _set(s)) / len(_set(s)) for d, t in docs for i, s in items
                if _set(s) and len(_set(t, _run(s)) & _set(s)) >= 0.8 * len(_set(s))}
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in got} == expected
    assert len(got) == len(expected) > 40


def test_items_beside_any_sign(spark):
    question = "What is the capital city of France?"
    texts = [f"He asked: “{question}” and left.", f"Quiz—{question}…Paris", f"«{question.upper()}»", "What is the capital", "It is the largest planet of all.",
             "the largest—planet", "largest\nplanets", "Rāma’s bow"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, "Largest planet"), (3, "Bow"), (4, "Rāma's bow")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in leaked_items(docs, items).collect()) == [(0, 1), (1, 1), (2, 1), (4, 2), (5, 2), (7, 4)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert leaked_items(docs, items.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), items).count() == 0
    assert leaked_items(docs, items).count() == 1
