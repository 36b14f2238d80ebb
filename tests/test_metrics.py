"""Scoring: known answers, AUROC laws against brute-force pair counting, validation and budgets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from effectlab.operators import experiments, metrics

SUB_SCHEMA = ("row_id bigint, run_id string, track string, id string, prediction_up double, prediction_down double, "
              "seed_predictions array<struct<seed:int,prediction_up:double,prediction_down:double,reasoning_trace:string>>, "
              "reasoning_trace string, tokens_used string, prompt_tokens string, num_tool_calls string, "
              "num_distinct_tools string, model_name string")


def _pairs(spark, rows):
    """rows: (id, label, usage); pert and gene are derived from the id."""
    return spark.createDataFrame([(i, i.split("_")[0], i.split("_")[1], lab, use) for i, lab, use in rows],
                                 "id string, pert string, gene string, label string, usage string")


def _subs(spark, rows, track="B", run="run1", calls="1", prompt="10"):
    """rows: (id, up, down)."""
    return spark.createDataFrame(
        [(n, run, track, i, u, d, None, "t", "5", prompt, calls, "5", "m") for n, (i, u, d) in enumerate(rows)],
        SUB_SCHEMA)


def test_perfect_six_rows_score_one(spark):
    labels = ["up", "none", "down", "none", "up", "down"]
    preds = [(0.9, 0), (0.1, 0), (0.1, 0.8), (0, 0.1), (0.8, 0.1), (0.1, 0.9)]
    ids = [f"P{i}_G{i}" for i in range(6)]
    pairs = _pairs(spark, [(i, lab, "Public") for i, lab in zip(ids, labels)])
    subs = _subs(spark, [(i, float(u), float(d)) for i, (u, d) in zip(ids, preds)])
    row = metrics.score_submission(metrics.solution_rows(pairs), subs).collect()[0]
    assert row["valid"] and row["score"] == 1.0 and row["error"] is None


def test_zero_pair_scores_zero_on_direction(spark):
    ids = ["P1_G1", "P2_G2", "P3_G3"]
    pairs = _pairs(spark, [(ids[0], "up", "Private"), (ids[1], "down", "Private"), (ids[2], "none", "Private")])
    subs = _subs(spark, [(ids[0], 0.0, 0.0), (ids[1], 0.0, 1.0), (ids[2], 0.0, 0.0)])
    row = metrics.score_submission(metrics.solution_rows(pairs), subs).collect()[0]
    assert (row["de_auroc"], row["dir_auroc"], row["score"]) == (0.75, 0.5, 0.625)


def test_constant_prediction_scores_half(spark):
    rows = [(f"P{i}_G{i}", ["up", "down", "none"][i % 3], "Public") for i in range(30)]
    subs = _subs(spark, [(r[0], 0.3, 0.2) for r in rows])
    row = metrics.score_submission(metrics.solution_rows(_pairs(spark, rows)), subs).collect()[0]
    assert row["score"] == 0.5


def _brute_auroc(pos, neg):
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auroc_equals_pair_counting_and_reverses(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b"):
        for i in range(400):
            # multiples of 1/64 give many ties; scores far apart land in different buckets
            score = rnd.randint(0, 64) / 64 * rnd.choice([1, 1, 1, 1000])
            rows.append((g, rnd.random() < 0.4, score))
    df = spark.createDataFrame(rows, "g string, target boolean, score double").repartition(7)
    got = {r["g"]: r for r in metrics.auroc(df, group_cols=("g",)).collect()}
    rev = {r["g"]: r["auroc"] for r in metrics.auroc(df.withColumn("score", -F.col("score")), ("g",)).collect()}
    for g in ("a", "b"):
        pos = [s for gg, t, s in rows if gg == g and t]
        neg = [s for gg, t, s in rows if gg == g and not t]
        assert got[g]["positives"] == len(pos) and got[g]["negatives"] == len(neg)
        assert got[g]["auroc"] == pytest.approx(_brute_auroc(pos, neg), abs=1e-12)
        assert rev[g] == pytest.approx(1 - got[g]["auroc"], abs=1e-12)


def test_auroc_one_class_is_null(spark):
    df = spark.createDataFrame([("a", True, 0.1), ("a", True, 0.3)], "g string, target boolean, score double")
    assert metrics.auroc(df, ("g",)).collect()[0]["auroc"] is None


def _validation_report(spark, pairs_rows, sub_rows, track="A", seeds=None):
    pairs = _pairs(spark, pairs_rows)
    subs = _subs(spark, sub_rows, track=track)
    if seeds is not None:
        subs = subs.withColumn("seed_predictions", F.expr(seeds))
    report = metrics.validate_submission(metrics.solution_rows(pairs), subs)
    return {r["check"]: r["n"] for r in report.collect()}


def test_validation_counts_each_violation(spark):
    pairs_rows = [("P1_G1", "up", "Public"), ("P2_G2", "down", "Public"), ("P3_G3", " None", "Public"),
                  ("P4_G4", "unknown", "Private")]
    sub_rows = [("P1_G1", float("inf"), 0.1), ("P2_G2", None, 0.1), ("P2_G2", 0.2, 0.1), ("P9_G9", 0.1, 0.1)]
    got = _validation_report(spark, pairs_rows, sub_rows,
                  seeds="array(named_struct('seed', 42, 'prediction_up', 0d, 'prediction_down', 0d, 'reasoning_trace', 'x'))")
    assert got["missing_id"] == 2          # P3 and P4
    assert got["extra_id"] == 1            # P9
    assert got["duplicate_id"] == 1        # second P2 row
    assert got["null_prediction"] == 1
    assert got["nonfinite_prediction"] == 1
    assert got["missing_seed"] == 4        # every row lacks seeds 43 and 44
    assert got["invalid_label"] == 1       # 'unknown'
    assert got["one_class_dir"] == 0 and got["one_class_de"] == 1


def test_only_none_labels_is_one_class(spark):
    rows = [(f"P{i}_G{i}", "none", "Public") for i in range(3)]
    got = _validation_report(spark, rows, [(r[0], 0.1, 0.1) for r in rows], track="C")
    assert got["one_class_de"] == 1 and got["one_class_dir"] == 1


def test_strict_validation_raises(spark):
    pairs = _pairs(spark, [("P1_G1", "up", "Public")])
    with pytest.raises(metrics.SubmissionError):
        metrics.validate_submission(metrics.solution_rows(pairs), _subs(spark, [("P2_G2", 0.1, 0.1)]), strict=True)


def test_budget_limit_is_inclusive_and_text_counts_zero(spark):
    pairs = _pairs(spark, [("P1_G1", "up", "Public"), ("P2_G2", "down", "Public"), ("P3_G3", "none", "Public")])
    subs = _subs(spark, [("P1_G1", 0.1, 0.1)], calls="250").unionByName(
        _subs(spark, [("P2_G2", 0.1, 0.1)], calls="251").withColumn("row_id", F.lit(10).cast("bigint"))).unionByName(
        _subs(spark, [("P3_G3", 0.1, 0.1)], calls="abc").withColumn("row_id", F.lit(11).cast("bigint")))
    row = metrics.check_budgets(metrics.solution_rows(pairs), subs).collect()[0]
    assert row["max_tool_calls"] == 251 and not row["calls_ok"] and row["first_over_calls"] == ["P2_G2"]
    ok = metrics.check_budgets(metrics.solution_rows(pairs), subs.filter("id <> 'P2_G2'")).collect()[0]
    assert ok["calls_ok"] and ok["max_tool_calls"] == 250


def test_counts_with_spaces_and_signs(spark):
    df = spark.createDataFrame([(" 1,200",), (" +7 ",), ("-3",), (None,), ("9999999999999999999999",)], "c string")
    from effectlab.functions.columns import parse_count
    assert [r[0] for r in df.select(parse_count("c")).collect()] == [0, 7, -3, 0, 2**63 - 1]


def test_over_budget_run_is_invalid(spark):
    rows = [(f"P{i}_G{i}", ["up", "down", "none"][i % 3], "Public") for i in range(6)]
    subs = _subs(spark, [(r[0], 0.1 * (i % 3), 0.1) for i, r in enumerate(rows)], track="A", prompt="5000")
    row = metrics.score_submission(metrics.solution_rows(_pairs(spark, rows)), subs).collect()[0]
    assert not row["valid"] and row["error"] == "over_budget" and row["score"] is None
    with pytest.raises(metrics.SubmissionError):
        metrics.score_submission(metrics.solution_rows(_pairs(spark, rows)), subs, strict=True)


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    from effectlab.sources.tables import read_table
    base = str(data_root / "sf0.01")
    solution = metrics.solution_rows(read_table(spark, base, "gene_pairs"))
    subs = read_table(spark, base, "submission_rows")
    a = metrics.auroc(metrics.binary_tasks(metrics.align_predictions(solution, subs))).collect()
    b = metrics.auroc(metrics.binary_tasks(metrics.align_predictions(solution.repartition(5), subs.repartition(11)))).collect()
    assert sorted(a) == sorted(b)


def test_auroc_with_tiny_huge_negative_and_infinite_scores(spark):
    import random
    rnd = random.Random(4)
    values = [0.0, -0.0, 1e-300, 3e-12, 4e-11, 4.0000001e-11, 0.5, 0.5 + 1e-15, 1.0, 2.0, 1e9, -1e-7, -3.5,
              float("inf"), float("-inf"), float("nan")]
    rows = [("g", rnd.random() < 0.5, rnd.choice(values) * (1 if rnd.random() < 0.9 else 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, target boolean, score double")
    got = metrics.auroc(df, ("g",)).collect()[0]["auroc"]

    def key(v):  # NaN sorts above everything, as in Spark
        return (1, 0.0) if v != v else (0, v)

    pos = [key(s) for _, t, s in rows if t]
    neg = [key(s) for _, t, s in rows if not t]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def testscore_buckets_are_monotone(spark):
    from effectlab.operators.metrics import score_bucket
    vals = sorted({0.0, 1e-320, 5e-324, 1e-300, 2.0 ** -20, 0.1, 0.25, 0.2500001, 0.49999999, 0.5, 0.75, 0.999999,
                   1.0, 1.5, 2.0, 3.9999, 4.0, 1e6, 1e300, -1e-300, -0.1, -0.5, -1.0, -7.0, -1e300,
                   float("inf"), float("-inf")})
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    got = [r[0] for r in df.select(score_bucket(F.col("s"))).collect()]
    assert got == sorted(got)


def test_null_scores_rank_below_all_others(spark):
    rows = [("a", True, None), ("a", True, 0.5), ("a", False, None), ("a", False, -9.0)]
    got = metrics.auroc(spark.createDataFrame(rows, "g string, target boolean, score double"), ("g",)).first()
    assert (got["positives"], got["negatives"], got["auroc"]) == (2, 2, (0.5 + 0 + 1 + 1) / 4)


def _aligned(pairs, rows):
    return metrics.align_predictions(metrics.solution_rows(pairs), rows)


# jobs that need only the questions a run has answered
MATCHED_ONLY = {
    "auroc": lambda pairs, rows: metrics.auroc(metrics.binary_tasks(_aligned(pairs, rows))),
    "binary_tasks": lambda pairs, rows: metrics.binary_tasks(_aligned(pairs, rows)),
    "confusion_matrix": lambda pairs, rows: metrics.confusion_matrix(metrics.decide_labels(_aligned(pairs, rows))),
    "decide_labels": lambda pairs, rows: metrics.decide_labels(_aligned(pairs, rows)),
    "mean_score_by_label": lambda pairs, rows: metrics.mean_score_by_label(_aligned(pairs, rows)),
    "multi_split_summary": lambda pairs, rows: experiments.multi_split_summary(pairs, rows),
    "score_submission": lambda pairs, rows: metrics.score_submission(metrics.solution_rows(pairs), rows),
    "validate_submission": lambda pairs, rows: metrics.validate_submission(metrics.solution_rows(pairs), rows),
    "leaderboard": lambda pairs, rows: experiments.leaderboard(metrics.solution_rows(pairs), rows),
}


@pytest.mark.parametrize("name", MATCHED_ONLY)
def test_no_row_is_made_for_every_run_and_question(spark, name):
    pairs = _pairs(spark, [("P1_G1", "up", "Public"), ("P2_G2", "none", "Private")])
    rows = _subs(spark, [("P1_G1", 0.9, 0.0)])
    plan = MATCHED_ONLY[name](pairs, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(scalar-subquery" not in plan and "explode(array_except" not in plan


# jobs whose memory in Spark's driver must not grow with the questions
SHUFFLED_BY_ID = ["binary_tasks", "confusion_matrix", "decide_labels", "mean_score_by_label", "multi_split_summary", "validate_submission", "leaderboard"]


@pytest.mark.parametrize("name", SHUFFLED_BY_ID)
def test_tables_of_questions_are_not_broadcast(spark, name):
    pairs = _pairs(spark, [("P1_G1", "up", "Public"), ("P2_G2", "none", "Private")])
    plan = MATCHED_ONLY[name](pairs, _subs(spark, [("P1_G1", 0.9, 0.0)]))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if re.search(r"Join \w+, .*\b(id|pert|gene)#\d+ = ", line)]
    assert joins and all("strategy=merge" in line for line in joins), joins


def test_runs_are_aligned_with_questions_they_lack(spark):
    pairs = _pairs(spark, [("P1_G1", "up", "Public"), ("P2_G2", "none", "Private"), ("P3_G3", "down", "Public")])
    rows = _subs(spark, [("P1_G1", 0.9, 0.0), ("P2_G2", 0.1, 0.0)]).union(
        _subs(spark, [("P1_G1", 0.5, 0.1), ("P1_G1", 0.4, 0.1)], run="run2").withColumn("row_id", F.col("row_id") + 10))
    got = sorted((r["run_id"], r["id"], r["matched"], r["prediction_up"]) for r in _aligned(pairs, rows).collect() if r["matched"])
    assert got == [("run1", "P1_G1", True, 0.9), ("run1", "P2_G2", True, 0.1), ("run2", "P1_G1", True, 0.4), ("run2", "P1_G1", True, 0.5)]
    lacking = sorted((r["run_id"], r["id"], r["prediction_up"]) for r in _aligned(pairs, rows).collect() if not r["matched"])
    assert lacking == [("run1", "P3_G3", None), ("run2", "P2_G2", None), ("run2", "P3_G3", None)]
