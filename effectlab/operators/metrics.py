"""Scoring: solution alignment, the two binary tasks, exact AUROC, validation and budgets.

The score of a run is the mean of two AUROCs: DE (mover against ``none``, score up + down) and DIR
(``up`` against ``down`` among movers, score up / (up + down)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import LABELS, norm_label, parse_count

TEST_USAGES = ("Public", "Private")

# Budget limits per track: prompt tokens, tool calls, distinct tools. None means unchecked.
TRACK_LIMITS = {
    "A": {"prompt": 4096, "calls": None, "tools": None},
    "B": {"prompt": 16384, "calls": 250, "tools": 100},
    "C": {"prompt": None, "calls": None, "tools": None},
}

# Score buckets per power of two used to spread the AUROC rank sums over many tasks.
SCORE_BUCKETS_PER_BINADE = 256

# The join hint for tables that grow with the questions. Their rows take many times the memory that their compressed files suggest,
# so Spark would take such a table for small and gather it in its driver to broadcast it.
SHUFFLED = "merge"


class SubmissionError(ValueError):
    """Raised by strict validation and scoring."""


def solution_rows(gene_pairs: DataFrame) -> DataFrame:
    """Distinct (id, label, usage) of the test part; labels trimmed and lower-cased."""
    return (gene_pairs.filter(F.col("usage").isin(*TEST_USAGES))
            .select("id", norm_label("label").alias("label"), "usage").distinct())


def submission_rows_once(submission_rows: DataFrame) -> DataFrame:
    """Submitted rows with re-delivered copies (same row_id) counted once."""
    return submission_rows.dropDuplicates(["row_id"])


def build_predictions(submission_rows: DataFrame) -> DataFrame:
    """Project submitted rows to their id and the two probabilities, values as stored."""
    return submission_rows_once(submission_rows).select(
        "row_id", "run_id", "id", "prediction_up", "prediction_down")


def _all_runs(submissions: DataFrame) -> Column:
    """Every run id, as a scalar subquery (its size is the number of runs, not of rows)."""
    return submissions.agg(F.array_sort(F.collect_set("run_id"))).scalar()


def align_predictions(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every solution row of every run, with that run's rows for the id (null when unmatched).

    Matched rows come from a plain join by id. The runs that lack an id are found from the list of those that have it,
    and that part drops out of the plan when a job keeps matched rows alone.
    """
    subs = (submission_rows_once(submissions).filter(F.col("run_id").isNotNull())
            .select("run_id", "id", "row_id", "prediction_up", "prediction_down"))
    columns = ["run_id", "id", "label", "usage", "row_id", "prediction_up", "prediction_down"]
    found = solution.join(subs.hint(SHUFFLED), "id").select(*columns)
    having = subs.groupBy("id").agg(F.collect_set("run_id").alias("_having"))
    lacking = F.array_except(_all_runs(subs), F.coalesce("_having", F.array().cast("array<string>")))
    missing = solution.join(having.hint(SHUFFLED), "id", "left").select(
        F.explode(lacking).alias("run_id"), "id", "label", "usage",
        *(F.lit(None).cast(subs.schema[c].dataType).alias(c) for c in columns[4:]))
    return found.unionByName(missing).withColumn("matched", F.col("row_id").isNotNull())


def binary_tasks(aligned: DataFrame, keep=()) -> DataFrame:
    """DE rows for every matched, validly labelled row; DIR rows for its movers.

    ``keep`` names extra columns of ``aligned`` to carry along (for example a seed).
    """
    up, down = F.col("prediction_up"), F.col("prediction_down")
    total = up + down
    de = F.struct(F.lit("de").alias("task"), (F.col("label") != "none").alias("target"),
                  total.alias("score"))
    dir_ = F.struct(F.lit("dir").alias("task"), (F.col("label") == "up").alias("target"),
                    (up / F.when(total == 0, F.lit(1.0)).otherwise(total)).alias("score"))
    tasks = F.when(F.col("label") == "none", F.array(de)).otherwise(F.array(de, dir_))
    return (aligned.filter(F.col("matched") & F.col("label").isin(*LABELS))
            .select("run_id", *keep, "usage", "id", F.inline(tasks)))


def _magnitude_key(a: Column) -> Column:
    """For a > 0: a non-decreasing integer from the binary exponent and the top 8 bits of the mantissa."""
    e = F.least(F.greatest(F.floor(F.log2(a)), F.lit(-1100)), F.lit(1100))
    m = F.least(F.greatest(F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * SCORE_BUCKETS_PER_BINADE), F.lit(0)),
                F.lit(SCORE_BUCKETS_PER_BINADE - 1))
    return ((e + 1101) * SCORE_BUCKETS_PER_BINADE + m + 1).cast("bigint")


def score_bucket(score: Column) -> Column:
    """A non-decreasing bucket number of a score: 256 buckets per power of two, mirrored below zero.

    Probabilities near 0 (log-probability answers give values like 1e-11) spread over many buckets
    instead of crowding one; NaN sorts last and infinities at the ends, as in Spark's ordering.
    """
    top = F.lit(1 << 40)
    return (F.when(score.isNull(), -top - 1).when(F.isnan(score), top + 1).when(score == float("inf"), top)
            .when(score == float("-inf"), -top).when(score == 0, F.lit(0).cast("bigint"))
            .when(score > 0, _magnitude_key(score)).otherwise(-_magnitude_key(-score)))


def double_wins(tasks: DataFrame, group_cols, target: str = "target", score: str = "score") -> DataFrame:
    """Per group: positives, negatives and ``wins2``, twice the pairs in which the positive scores higher (a tie is half a pair).

    Rows are reduced to positive and negative counts per distinct score, and scores are cut into
    ordered buckets by magnitude. Inside each (group, bucket) a running sum gives the negatives below each score;
    the bucket's partial sums then go to a table with one row per (group, bucket), where the negatives
    of earlier buckets are added. No window ever holds a whole group, and the input is read once.
    A null score ranks below all others.
    """
    g = list(group_cols)
    dec = "decimal(38,0)"
    per_score = (tasks.groupBy(*g, F.col(score).alias("_s"))
                 .agg(F.count_if(F.col(target)).alias("_p"), F.count_if(~F.col(target)).alias("_n"))
                 .withColumn("_b", score_bucket(F.col("_s"))))
    inside = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_below", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    # twice the wins inside the bucket: each positive beats the lower negatives and ties the equal ones
    wins2 = F.col("_p").cast(dec) * (F.col("_below").cast(dec) * 2 + F.col("_n").cast(dec))
    buckets = ranked.groupBy(*g, "_b").agg(F.sum(wins2).alias("_w2"), F.sum("_p").alias("_bp"),
                                           F.sum("_n").alias("_bn"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = buckets.withColumn("_off", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)))
    total2 = F.col("_w2") + F.col("_bp").cast(dec) * F.col("_off").cast(dec) * 2
    return with_offset.groupBy(*g).agg(F.sum("_bp").cast("bigint").alias("positives"), F.sum("_bn").cast("bigint").alias("negatives"),
                                       F.sum(total2).alias("wins2"))


def share_of_wins(wins2: Column, positives: Column, negatives: Column) -> Column:
    """AUROC from the double wins and the sizes of the two classes (null when a class is empty)."""
    pairs2 = positives.cast("double") * negatives.cast("double") * 2.0
    return F.when((positives > 0) & (negatives > 0), wins2.cast("double") / pairs2)


def auroc(tasks: DataFrame, group_cols=("run_id", "usage", "task"),
          target: str = "target", score: str = "score") -> DataFrame:
    """Exact AUROC per group, ties counting one half (the Mann-Whitney statistic).

    Columns: the group columns, positives, negatives, auroc (null when a class is empty).
    """
    wins = double_wins(tasks, group_cols, target, score)
    return wins.select(*group_cols, "positives", "negatives",
                       share_of_wins(F.col("wins2"), F.col("positives"), F.col("negatives")).alias("auroc"))


def _matched_ids(solution: DataFrame) -> DataFrame:
    return solution.select("id").distinct()


def check_budgets(solution: DataFrame, submissions: DataFrame, limits: dict | None = None) -> DataFrame:
    """Largest prompt tokens, tool calls and tool count per run against its track's limits."""
    limits = limits or TRACK_LIMITS
    subs = submission_rows_once(submissions).join(_matched_ids(solution).hint(SHUFFLED), "id", "left_semi")
    subs = subs.select("run_id", "track", "id", parse_count("prompt_tokens").alias("pt"),
                       parse_count("num_tool_calls").alias("calls"),
                       parse_count("num_distinct_tools").alias("tools"))

    def limit_of(kind: str) -> Column:
        expr = None
        for track, lim in limits.items():
            if lim.get(kind) is not None:
                cond = F.col("track") == track
                expr = F.when(cond, F.lit(lim[kind])) if expr is None else expr.when(cond, F.lit(lim[kind]))
        return F.lit(None).cast("bigint") if expr is None else expr.cast("bigint")

    runs = submission_rows_once(submissions).groupBy("run_id").agg(F.max("track").alias("track"))
    maxima = subs.groupBy("run_id").agg(F.max("pt").alias("max_prompt_tokens"),
                                        F.max("calls").alias("max_tool_calls"),
                                        F.max("tools").alias("max_distinct_tools"))
    with_limits = subs.withColumn("_lim", limit_of("calls"))
    over = (with_limits.filter(F.col("_lim").isNotNull() & (F.col("calls") > F.col("_lim")))
            .select("run_id", "id").distinct()
            .withColumn("_r", F.row_number().over(Window.partitionBy("run_id").orderBy("id")))
            .filter(F.col("_r") <= 5)
            .groupBy("run_id").agg(F.array_sort(F.collect_list("id")).alias("first_over_calls")))
    res = runs.join(maxima, "run_id", "left").join(over, "run_id", "left")
    zero = F.lit(0).cast("bigint")

    def ok(value: str, kind: str) -> Column:
        lim = limit_of(kind)
        return F.when(lim.isNull(), F.lit(True)).otherwise(F.coalesce(F.col(value), zero) <= lim)

    return res.select(
        "run_id", "track",
        F.coalesce("max_prompt_tokens", zero).alias("max_prompt_tokens"),
        F.coalesce("max_tool_calls", zero).alias("max_tool_calls"),
        F.coalesce("max_distinct_tools", zero).alias("max_distinct_tools"),
        ok("max_prompt_tokens", "prompt").alias("prompt_ok"),
        ok("max_tool_calls", "calls").alias("calls_ok"),
        ok("max_distinct_tools", "tools").alias("tools_ok"),
        F.coalesce("first_over_calls", F.array().cast("array<string>")).alias("first_over_calls"))


def _nonfinite(c: Column) -> Column:
    return F.isnan(c) | (c == float("inf")) | (c == float("-inf"))


VALIDATION_CHECKS = ("missing_id", "extra_id", "duplicate_id", "null_prediction", "nonfinite_prediction",
                     "missing_seed", "invalid_label", "one_class_de", "one_class_dir")


def validate_submission(solution: DataFrame, submissions: DataFrame, strict: bool = False,
                        seeds=(42, 43, 44)) -> DataFrame:
    """One row per (run_id, check) with the number of violations; passed when it is 0.

    In strict mode the first failed check raises ``SubmissionError``.
    """
    subs = submission_rows_once(submissions)
    sol_ids = _matched_ids(solution).withColumn("_in_sol", F.lit(True))
    runs = subs.groupBy("run_id").agg(F.max("track").alias("track"))
    up, down = F.col("prediction_up"), F.col("prediction_down")
    seed_ok = F.forall(F.array(*[F.lit(s) for s in seeds]),
                       lambda s: F.coalesce(F.array_contains(F.col("seed_predictions.seed"), s), F.lit(False)))
    flagged = subs.join(sol_ids.hint(SHUFFLED), "id", "left")
    per_run = flagged.groupBy("run_id").agg(
        F.count("*").alias("_rows"),
        F.count_distinct("id").alias("_ids"),
        F.count_distinct(F.when(F.col("_in_sol").isNull(), F.col("id"))).alias("extra_id"),
        F.count_distinct(F.when(F.col("_in_sol"), F.col("id"))).alias("_matched_ids"),
        F.count_if(F.col("_in_sol") & (up.isNull() | down.isNull())).alias("null_prediction"),
        F.count_if(F.col("_in_sol") & (_nonfinite(up) | _nonfinite(down))).alias("nonfinite_prediction"),
        F.count_if((F.col("track") == "A") & ~seed_ok).alias("missing_seed"))
    n_sol_ids = solution.agg(F.count_distinct("id")).scalar()
    n_invalid = solution.agg(F.count_if(~F.coalesce(F.col("label").isin(*LABELS), F.lit(False)))).scalar()
    tasks = binary_tasks(align_predictions(solution, submissions))
    classes = (tasks.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("task") == "de", F.col("target"))).alias("_de"),
        F.count_distinct(F.when(F.col("task") == "dir", F.col("target"))).alias("_dir")))
    wide = (runs.join(per_run, "run_id", "left").join(classes, "run_id", "left")
            .withColumn("_sol_ids", n_sol_ids).withColumn("invalid_label", n_invalid))
    zero = F.lit(0).cast("bigint")
    counts = {
        "missing_id": F.col("_sol_ids") - F.coalesce("_matched_ids", zero),
        "extra_id": F.coalesce("extra_id", zero),
        "duplicate_id": F.coalesce(F.col("_rows") - F.col("_ids"), zero),
        "null_prediction": F.coalesce("null_prediction", zero),
        "nonfinite_prediction": F.coalesce("nonfinite_prediction", zero),
        "missing_seed": F.coalesce("missing_seed", zero),
        "invalid_label": F.col("invalid_label"),
        "one_class_de": F.when(F.coalesce("_de", zero) < 2, 1).otherwise(0),
        "one_class_dir": F.when(F.coalesce("_dir", zero) < 2, 1).otherwise(0),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("check"), v.cast("bigint").alias("n")) for k, v in counts.items()])
    out = wide.select("run_id", F.inline(entries)).withColumn("passed", F.col("n") == 0)
    if strict:
        _raise_first_failure(out)
    return out


def _raise_first_failure(report: DataFrame) -> None:
    order = F.array_position(F.array(*[F.lit(c) for c in VALIDATION_CHECKS]), F.col("check"))
    failed = report.filter(~F.col("passed")).orderBy("run_id", order).limit(1).collect()
    if failed:
        row = failed[0]
        raise SubmissionError(f"run {row['run_id']}: check {row['check']} failed ({row['n']})")


def score_submission(solution: DataFrame, submissions: DataFrame, strict: bool = False,
                     limits: dict | None = None) -> DataFrame:
    """DE AUROC, DIR AUROC and their mean per (run_id, usage) after budget and value checks.

    A part is invalid when its run is over budget, a solution id is unmatched, a matched prediction is
    null, NaN or infinite, or a task holds one class; ``error`` names the first of these and the scores
    are null. Strict mode raises on the first invalid part instead.
    """
    budgets = check_budgets(solution, submissions, limits).select(
        "run_id", (F.col("prompt_ok") & F.col("calls_ok") & F.col("tools_ok")).alias("_budget_ok"))
    aligned = align_predictions(solution, submissions)
    up, down = F.col("prediction_up"), F.col("prediction_down")
    # ids are counted, so no run needs a row for each one it lacks; a null id is never matched
    sizes = solution.groupBy("usage").agg((F.count_distinct("id") + F.count_if(F.col("id").isNull())).alias("_ids"))
    found = aligned.filter("matched").groupBy("run_id", "usage").agg(
        F.count_distinct("id").alias("_found"), F.count_if(up.isNull() | down.isNull()).alias("_null"),
        F.count_if(_nonfinite(up) | _nonfinite(down)).alias("_nonfinite"))
    parts = (budgets.filter(F.col("run_id").isNotNull())
             .select("*", F.inline(sizes.agg(F.collect_list(F.struct("usage", "_ids"))).scalar()))
             .join(found, ["run_id", "usage"], "left")
             .withColumn("_unmatched", F.col("_ids") - F.coalesce("_found", F.lit(0))))
    tasks = binary_tasks(aligned)
    scores = auroc(tasks).groupBy("run_id", "usage").agg(
        F.max(F.when(F.col("task") == "de", F.col("auroc"))).alias("_de"),
        F.max(F.when(F.col("task") == "dir", F.col("auroc"))).alias("_dir"))
    res = parts.join(scores, ["run_id", "usage"], "left")
    error = (F.when(~F.coalesce("_budget_ok", F.lit(True)), F.lit("over_budget"))
             .when(F.col("_unmatched") > 0, F.lit("missing_id"))
             .when(F.col("_null") > 0, F.lit("null_prediction"))
             .when(F.col("_nonfinite") > 0, F.lit("nonfinite_prediction"))
             .when(F.col("_de").isNull(), F.lit("one_class_de"))
             .when(F.col("_dir").isNull(), F.lit("one_class_dir")))
    out = (res.withColumn("error", error)
           .select("run_id", "usage",
                   F.when(F.col("error").isNull(), F.col("_de")).alias("de_auroc"),
                   F.when(F.col("error").isNull(), F.col("_dir")).alias("dir_auroc"),
                   F.when(F.col("error").isNull(), (F.col("_de") + F.col("_dir")) / 2).alias("score"),
                   F.col("error").isNull().alias("valid"), "error"))
    if strict:
        bad = out.filter(~F.col("valid")).orderBy("run_id", "usage").limit(1).collect()
        if bad:
            raise SubmissionError(f"run {bad[0]['run_id']} {bad[0]['usage']}: {bad[0]['error']}")
    return out


def decide_labels(aligned: DataFrame) -> DataFrame:
    """Hard label per aligned row: none below a mover score of 0.5, else the larger direction."""
    up, down = F.col("prediction_up"), F.col("prediction_down")
    pred = F.when(up + down < 0.5, "none").when(up >= down, "up").otherwise("down")
    return (aligned.filter(F.col("matched") & F.col("label").isin(*LABELS))
            .select("run_id", "usage", "id", "label", pred.alias("pred"))
            .withColumn("correct", F.col("pred") == F.col("label")))


def confusion_matrix(decided: DataFrame) -> DataFrame:
    """Counts of decided labels per (run_id, true label)."""
    return decided.groupBy("run_id", "label").agg(
        F.count_if(F.col("pred") == "up").alias("pred_up"),
        F.count_if(F.col("pred") == "down").alias("pred_down"),
        F.count_if(F.col("pred") == "none").alias("pred_none"),
        F.count("*").alias("total"))


def mean_score_by_label(aligned: DataFrame) -> DataFrame:
    return (aligned.filter(F.col("matched") & F.col("label").isin(*LABELS))
            .groupBy("run_id", "label")
            .agg(F.count("*").alias("rows"),
                 F.avg(F.col("prediction_up") + F.col("prediction_down")).alias("mean_mover_score")))


def direction_accuracy(aligned: DataFrame) -> DataFrame:
    """Share of movers whose larger direction (ties count as up) is right, beside always-up."""
    movers = aligned.filter(F.col("matched") & F.col("label").isin("up", "down"))
    pred = F.when(F.col("prediction_up") >= F.col("prediction_down"), "up").otherwise("down")
    return movers.groupBy("run_id").agg(
        F.count("*").alias("movers"),
        (F.count_if(pred == F.col("label")) / F.count("*")).alias("accuracy"),
        (F.count_if(F.col("label") == "up") / F.count("*")).alias("always_up"))


def seed_scores(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """DE AUROC, DIR AUROC and their mean for every seed of track A files, per part.

    Each seed's own prediction pair (from the per-seed column of the file) is scored on the matched
    solution rows, so the spread between seeds shows how much the seed ensemble smooths. Rows without
    a seed entry are left out of that seed. Columns: run_id, seed, usage, rows, de_auroc, dir_auroc,
    score (null when a task holds one class).
    """
    per_seed = (submission_rows_once(submissions).filter(F.col("track") == "A")
                .select("run_id", "id", F.explode("seed_predictions").alias("_sp"))
                .select("run_id", "id", F.col("_sp.seed").alias("seed"),
                        F.col("_sp.prediction_up").alias("prediction_up"),
                        F.col("_sp.prediction_down").alias("prediction_down")))
    aligned = solution.join(per_seed.hint(SHUFFLED), "id").withColumn("matched", F.lit(True))
    tasks = binary_tasks(aligned, keep=("seed",))
    scores = auroc(tasks, group_cols=("run_id", "seed", "usage", "task"))
    rows = aligned.filter(F.col("label").isin(*LABELS)).groupBy("run_id", "seed", "usage").agg(F.count("*").alias("rows"))
    wide = scores.groupBy("run_id", "seed", "usage").agg(
        F.max(F.when(F.col("task") == "de", F.col("auroc"))).alias("de_auroc"),
        F.max(F.when(F.col("task") == "dir", F.col("auroc"))).alias("dir_auroc"))
    return rows.join(wide, ["run_id", "seed", "usage"], "left").select(
        "run_id", "seed", "usage", "rows", "de_auroc", "dir_auroc",
        ((F.col("de_auroc") + F.col("dir_auroc")) / 2).alias("score"))
