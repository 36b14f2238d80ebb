import numpy as np
import pytest

from effectlab.llm import neighbours


def _plain(ids, x, queries, k):
    out = {}
    for q in queries:
        score = (x[ids == q][0] * x).sum(axis=1)
        order = [(-s, i) for s, i in zip(score, ids, strict=True) if i != q]
        out[int(q)] = [(int(i), -s) for s, i in sorted(order)[:k]]
    return out


def _search(spark, ids, x, every, k, **options):
    df = spark.createDataFrame([(int(i), [float(v) for v in row], 0) for i, row in zip(ids, x, strict=True)], "vec_id long, embedding array<float>, label int").repartition(3)
    out = {}
    for r in sorted(neighbours.search(df, df.filter(f"vec_id % {every} = 0"), k, **options).collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("spread,most_probes", [(0.15, 6), (100.0, 16)])
def test_recall_against_comparing_everything(spark, spread, most_probes, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((40, 24))[rng.integers(0, 40, 3000)] + spread * rng.standard_normal((3000, 24))).astype(np.float32).astype(float)
    assert neighbours.fit(x, 16, 10, 0.97).probes <= most_probes
    ids = rng.permutation(3000)
    got, plain = _search(spark, ids, x, 20, 10), _plain(ids, x, ids[ids % 20 == 0], 10)
    assert got.keys() == plain.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in plain[q]}) for q in plain]
    assert np.mean(hits) >= 9


def test_copies_and_ties_go_to_smaller_ids(spark):
    x = np.ones((90, 3))
    x[60:] = [1, 0.1, 0]
    got = _search(spark, np.arange(90), x, 30, 20)
    assert got == _plain(np.arange(90), x.astype(np.float32).astype(float), np.arange(0, 90, 30), 20)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [-1.0, -1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.search(df, df, 5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got) == [
        (0, 1, 1, 4.0), (0, 2, 9, -3.0), (1, 1, 0, 4.0), (1, 2, 9, -3.0), (9, 1, 0, -3.0), (9, 2, 1, -3.0)]
    assert neighbours.search(df.limit(0), df).count() == neighbours.search(df, df.limit(0)).count() == 0
