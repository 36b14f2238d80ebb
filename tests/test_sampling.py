"""Quotas, exact stratified samples, shuffles, caps, few-shot draws and blocked splits."""

import hashlib

import pytest
from pyspark.sql import functions as F

from effectlab.operators import sampling


def _strata(spark, counts):
    rows = []
    for label, n in counts.items():
        rows += [(f"P{i % 40}_{label}{i}", f"P{i % 40}", f"{label}{i}", label) for i in range(n)]
    return spark.createDataFrame(rows, "id string, pert string, gene string, label string")


def test_largest_remainder_known_answer(spark):
    strata = _strata(spark, {"up": 2359, "down": 1086, "none": 4260})
    got = {r["label"]: r["quota"] for r in sampling.allocate_quotas(strata, 150).collect()}
    assert got == {"up": 46, "down": 21, "none": 83}


@pytest.mark.parametrize("n", [0, 1, 7, 150, 10_000])
def test_quotas_sum_to_m_and_fit(spark, n):
    strata = _strata(spark, {"up": 13, "down": 5, "none": 40}).unionByName(
        spark.createDataFrame([("X_1", "X", "1", None)], "id string, pert string, gene string, label string"))
    quotas = sampling.allocate_quotas(strata, n).collect()
    if n <= 0:
        assert quotas == []
        return
    assert sum(r["quota"] for r in quotas) == min(n, 59)
    assert all(r["quota"] <= r["count"] for r in quotas)


def test_sample_is_exact_and_independent_of_partitioning(spark):
    strata = _strata(spark, {"up": 300, "down": 90, "none": 700})
    a = sampling.stratified_sample(strata, 150, seed=7)
    b = sampling.stratified_sample(strata.repartition(13), 150, seed=7)
    quotas = {r["label"]: r["quota"] for r in sampling.allocate_quotas(strata, 150).collect()}
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == quotas
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r["position"] for r in a.collect()) == list(range(1, 151))
    other = sampling.stratified_sample(strata, 150, seed=8)
    assert sorted(r["id"] for r in a.collect()) != sorted(r["id"] for r in other.collect())


@pytest.mark.parametrize("n", [150, 1200])
def test_sample_matches_brute_force(spark, n):
    # 150 takes the partial top-k path, 1200 the bucketed ranks; both must pick the same rows as this
    strata = _strata(spark, {"up": 900, "down": 300, "none": 1500}).unionByName(
        spark.createDataFrame([(f"X_{i}", "X", f"{i}", None) for i in range(40)],
                              "id string, pert string, gene string, label string"))
    quotas = {r["label"]: r["quota"] for r in sampling.allocate_quotas(strata, n).collect()}

    def key(row):
        text = ":".join(["5"] + [v for v in row if v is not None])
        return int(hashlib.md5(text.encode()).hexdigest()[:15], 16), row
    want = []
    for label, quota in quotas.items():
        rows = sorted(tuple(r) for r in strata.filter(F.col("label").eqNullSafe(F.lit(label))).collect())
        want += [r[0] for r in sorted(rows, key=key)[:quota]]
    got = [r["id"] for r in sampling.stratified_sample(strata, n, seed=5).collect()]
    assert sorted(got) == sorted(want) and len(got) == min(n, 2740)


def _pairs(spark, n_train=200, n_test=30):
    rows = [(f"T{i % 17}_G{i}", f"T{i % 17}", f"G{i}", ["up", "down", "none", " None", None][i % 5], "Train")
            for i in range(n_train)]
    rows += [(f"Q{i % 3}_H{i}", f"Q{i % 3}", f"H{i}", "none", "Public" if i % 2 else "Private") for i in range(n_test)]
    return spark.createDataFrame(rows, "id string, pert string, gene string, label string, usage string")


def test_shuffle_is_a_permutation(spark):
    pairs = _pairs(spark)
    a = sampling.seeded_shuffle(pairs, seed=3).collect()
    b = sampling.seeded_shuffle(pairs.repartition(5), seed=3).collect()
    assert sorted(r["position"] for r in a) == list(range(1, 31))
    assert sorted(a) == sorted(b)


def test_cap_rows_keeps_first_n_per_usage(spark):
    got = sampling.cap_rows(_pairs(spark), n=10).collect()
    by_usage = {}
    for r in got:
        by_usage.setdefault(r["usage"], []).append(r)
    assert {u: len(v) for u, v in by_usage.items()} == {"Train": 10, "Public": 10, "Private": 10}
    train_ids = sorted(r["id"] for r in by_usage["Train"])
    all_train = sorted(r["id"] for r in _pairs(spark).filter("usage = 'Train'").collect())
    assert train_ids == all_train[:10]


def test_fewshot_depends_on_seed_only(spark):
    got = sampling.sample_fewshot(_pairs(spark), seeds=(42, 43), k=2).collect()
    for seed in (42, 43):
        rows = [r for r in got if r["seed"] == seed]
        assert sorted(r["position"] for r in rows) == list(range(1, 7))
        assert sorted(r["label"] for r in rows) == ["down", "down", "none", "none", "up", "up"]
    again = sampling.sample_fewshot(_pairs(spark).repartition(3), seeds=(42, 43), k=2).collect()
    assert sorted(got) == sorted(again)


def test_blocked_split_shares_no_key(spark):
    rows = spark.createDataFrame([(f"P{p}_G{g}", f"P{p}", f"G{g}", "none") for p in range(12) for g in range(20)],
                                 "id string, pert string, gene string, label string")
    split = sampling.blocked_split(rows, seed=5).cache()
    dev, ev = split.filter("split = 'dev'"), split.filter("split = 'eval'")
    assert dev.select("pert").intersect(ev.select("pert")).count() == 0
    assert dev.select("gene").intersect(ev.select("gene")).count() == 0
    assert ev.select("pert").distinct().count() == 3 and ev.select("gene").distinct().count() == 6
    assert ev.count() == 18 and dev.count() == 9 * 14
    assert sorted(split.collect()) == sorted(sampling.blocked_split(rows.repartition(4), seed=5).collect())


def test_null_label_is_its_own_stratum(spark):
    strata = _strata(spark, {"up": 30, "none": 60}).unionByName(spark.createDataFrame(
        [(f"N_{i}", "N", str(i), None) for i in range(10)], "id string, pert string, gene string, label string"))
    got = {r["label"]: r["count"] for r in sampling.stratified_sample(strata, 50, seed=1).groupBy("label").count().collect()}
    assert got == {"up": 15, "none": 30, None: 5}
