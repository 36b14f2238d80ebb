"""Effect statistics to labelled pairs: thresholds, latest measurement, ingest and the benchmark build."""

import datetime as dt
import hashlib
import math

import pandas as pd

from pyspark.sql import functions as F

from effectlab.operators import datasets
from effectlab.plans import jobs

SCHEMA = ("effect_id bigint, screen_id string, pert string, gene string, log2fc double, fdr double, "
          "base_mean double, measured_at timestamp, loaded_at timestamp")
T = dt.datetime(2024, 5, 1)
LFC = math.log2(1.5)


def _effects(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_thresholds_are_exact(spark):
    rows = [(1, "S", "p", "a", LFC, 0.049, 1.0, T, T), (2, "S", "p", "b", -LFC, 0.01, 1.0, T, T),
            (3, "S", "p", "c", 2.0, 0.05, 1.0, T, T), (4, "S", "p", "d", LFC - 1e-12, 0.01, 1.0, T, T),
            (5, "S", "p", "e", float("nan"), 0.01, 1.0, T, T), (6, "S", "p", "f", 1.0, None, 1.0, T, T),
            (6, "S", "p", "f", 1.0, None, 1.0, T, T)]
    got = {r["effect_id"]: r["label"] for r in datasets.label_screen_effects(_effects(spark, rows)).collect()}
    assert got == {1: "up", 2: "down", 3: "none", 4: "none", 5: None, 6: None}


def test_negating_fold_change_swaps_directions(spark):
    rows = [(i, "S", "p", f"g{i}", (i - 10) / 5, (i % 7) / 50, 1.0, T, T) for i in range(20)]
    df = _effects(spark, rows)
    a = {r["effect_id"]: r["label"] for r in datasets.label_screen_effects(df).collect()}
    b = {r["effect_id"]: r["label"] for r in datasets.label_screen_effects(df.withColumn("log2fc", -F.col("log2fc"))).collect()}
    swap = {"up": "down", "down": "up", "none": "none"}
    assert all(b[k] == swap[v] for k, v in a.items())


def test_latest_valid_measurement_wins(spark):
    later = T + dt.timedelta(days=3)
    rows = [(1, "S1", " p ", "g", 2.0, 0.01, 1.0, T, T),
            (2, "S2", "P", "G ", -2.0, 0.01, 1.0, later, T),      # later measurement, other screen
            (3, "S2", "P", "g", 0.0, 1.5, 1.0, later + dt.timedelta(days=1), T),  # invalid fdr
            (4, "S1", "P", "g", 2.0, 0.01, 1.0, T, later)]        # same time, loaded later
    df = _effects(spark, rows)
    pairs = datasets.build_labelled_pairs(df).collect()
    assert len(pairs) == 1 and pairs[0]["id"] == "P_G" and pairs[0]["effect_id"] == 2
    assert pairs[0]["label"] == "down" and pairs[0]["n_measurements"] == 3
    kept, bad = datasets.ingest_screen_effects(df)
    kept = {r["screen_id"]: r for r in kept.collect()}
    assert kept["S1"]["effect_id"] == 4 and kept["S1"]["n_versions"] == 2 and kept["S2"]["effect_id"] == 2
    assert [r["reason"] for r in bad.collect()] == ["bad_fdr"]


def test_ingest_job_is_idempotent(spark, scratch):
    rows = [(i, f"S{i % 2}", "p", f"g{i % 5}", 1.0, 0.01, None, T + dt.timedelta(hours=i), T) for i in range(12)]
    rows += [(99, "S0", "p", None, 1.0, 0.01, None, T, T), (99, "S0", "p", None, 1.0, 0.01, None, T, T)]
    df = _effects(spark, rows)
    first = jobs.ingest_screen_effects_job(spark, df, scratch).collect()[0]
    assert (first["rows_read"], first["repeated"], first["quarantined"], first["kept"]) == (14, 1, 1, 10)
    second = jobs.ingest_screen_effects_job(spark, df, scratch).collect()[0]
    assert second["kept"] == 10
    from effectlab.sources.store import read_current
    assert read_current(spark, f"{scratch}/effects").count() == 10


def test_benchmark_build_has_disjoint_pools(spark):
    rows = []
    n = 0
    for p in range(20):
        for g in range(60):
            n += 1
            lfc = 1.5 if (p + g) % 5 == 0 else (-1.2 if (p + g) % 7 == 0 else 0.1 * ((g % 3) - 1))
            rows.append((n, "S", f"P{p}", f"G{g}", lfc, 0.001 if abs(lfc) > 1 else 0.5, 1.0, T, T))
    built = datasets.build_benchmark_pairs(_effects(spark, rows), seed=3).cache()
    for key in ("pert", "gene"):
        per = built.groupBy(key).agg(F.count_distinct("split").alias("n")).filter("n > 1")
        assert per.count() == 0
    pos = built.filter("kind = 'positive'").groupBy("pert").count().collect()
    assert all(r["count"] <= 9 for r in pos)
    assert built.filter("kind = 'negative'").filter("label <> 'none'").count() == 0
    assert built.select("id").distinct().count() == built.count()


def test_disjoint_split_sizes(spark):
    pairs = spark.createDataFrame([(f"P{p}_G{g}", f"P{p}", f"G{g}", "none") for p in range(30) for g in range(50)],
                                  "id string, pert string, gene string, label string")
    split = datasets.disjoint_split(pairs, seed=1).cache()
    perts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count_distinct("pert").alias("n")).collect()}
    genes = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count_distinct("gene").alias("n")).collect()}
    assert perts == {"train": 24, "val": 3, "test": 3} and genes == {"train": 30, "val": 10, "test": 10}


def _hash60(seed, value) -> int:
    return int(hashlib.md5(f"{seed}:{value}".encode()).hexdigest()[:15], 16)


def _negatives_by_hand(pairs: pd.DataFrame, positives: pd.DataFrame, seed, max_abs=0.25, per_pert=20):
    """Plain pandas statement of the two-step negative draw, for comparison."""
    extra = ["split"] if "split" in pairs.columns and "split" in positives.columns else []
    pos_keys = set(map(tuple, positives[["pert", *extra]].dropna().values.tolist()))
    cand = pairs[(pairs["label"] == "none") & (pairs["log2fc"].abs() < max_abs)]
    cand = cand[[tuple(k) in pos_keys for k in cand[["pert", *extra]].values.tolist()]].copy()
    cand["_h"] = [_hash60(seed, i) for i in cand["id"]]
    cand = cand.sort_values(["_h", "id"])
    need = positives.dropna(subset=["gene"]).groupby(["gene", *extra]).size().to_dict()
    first = []
    for key, grp in cand.groupby(["gene", *extra], sort=False):
        take = need.get(key if extra else key[0], 0)
        first.extend(grp["id"].head(take))
    have = positives.groupby(["pert", *extra]).size().to_dict()
    chosen_first = cand[cand["id"].isin(first)]
    for key, n in chosen_first.groupby(["pert", *extra]).size().items():
        have[key] = have.get(key, 0) + n
    rest = cand[~cand["id"].isin(first)]
    second = []
    for key, grp in rest.groupby(["pert", *extra], sort=False):
        second.extend(grp["id"].head(max(per_pert - have.get(key if extra else key[0], 0), 0)))
    return sorted([(i, "gene") for i in first] + [(i, "pert") for i in second])


def _pairs_with_hot_gene():
    rows = []
    for p in range(12):
        for g in range(15):
            lfc = 2.0 if (p * 7 + g) % 6 == 0 else ((p + g) % 5 - 2) / 20
            rows.append((f"P{p}_G{g}", f"P{p}", f"G{g}", "up" if lfc > 1 else "none", lfc, 0.01))
    # a hot gene with a candidate in very many perts, and odd rows: null gene, null and NaN fold change
    rows += [(f"Q{p}_HOT", f"P{p % 12}", "HOT", "none", 0.01, 0.9) for p in range(200)]
    rows += [("P1_", "P1", None, "none", 0.0, 0.9), ("P2_N", "P2", "N", "none", None, 0.9),
             ("P3_NAN", "P3", "NAN", "none", float("nan"), 0.9), ("X_G1", "X", "G1", "none", 0.0, 0.9)]
    return rows


def test_negatives_match_brute_force(spark):
    pairs = spark.createDataFrame(_pairs_with_hot_gene(),
                                  "id string, pert string, gene string, label string, log2fc double, fdr double")
    positives = pairs.filter("label = 'up'").union(
        spark.createDataFrame([("P0_HOT+", "P0", "HOT", "up", 3.0, 0.001)] * 30, pairs.schema))
    for seed in (1, 42):
        got = sorted((r["id"], r["step"]) for r in datasets.sample_negatives(pairs, positives, seed=seed).collect())
        assert got == _negatives_by_hand(pairs.toPandas(), positives.toPandas(), seed)
        assert len(got) == len({i for i, _ in got})


def test_negatives_within_splits_match_brute_force(spark):
    pairs = spark.createDataFrame([r + ("train" if int(r[1][1:] or 0) % 3 else "test",) for r in _pairs_with_hot_gene()],
                                  "id string, pert string, gene string, label string, log2fc double, fdr double, "
                                  "split string")
    positives = pairs.filter("label = 'up'")
    got = sorted((r["id"], r["step"]) for r in datasets.sample_negatives(pairs, positives, seed=7).collect())
    assert got == _negatives_by_hand(pairs.toPandas(), positives.toPandas(), 7)


def test_negatives_on_stored_effects_match_brute_force(spark, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.001" / "screen_effects.parquet"))
    pairs = datasets.build_labelled_pairs(raw).cache()
    positives = datasets.top_effects(pairs, datasets.eligible_perts(pairs)).cache()
    got = sorted((r["id"], r["step"]) for r in datasets.sample_negatives(pairs, positives, seed=42).collect())
    assert got == _negatives_by_hand(pairs.toPandas(), positives.toPandas(), 42)
