"""Tell whether one accepted run really beats another: score differences with their standard error over perts.

Questions about one pert resemble each other, so the spread comes from leaving out a whole pert at a time (the jackknife).
No score is computed anew for that: a pert's part in the pairs that an AUROC counts is taken off the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.operators import metrics
from effectlab.session import materialize

_DEC = "decimal(38,0)"


def _wins_by_pert(tasks: DataFrame) -> DataFrame:
    """Per (run_id, task, pert): its positives and negatives, ``won2`` and ``lost2``, twice the pairs won by its positives and lost by its
    negatives against all rows of the run, and ``inner2``, twice those won inside the pert."""
    g = ["run_id", "task"]
    counts = tasks.groupBy(*g, "pert", "score").agg(F.count_if("target").alias("p"), F.count_if(~F.col("target")).alias("n"))
    counts = counts.withColumn("_b", metrics.score_bucket(F.col("score")))
    # sums up to a score stay inside its bucket; whole buckets below are added from the small table of buckets
    up_to, same = Window.partitionBy(*g, "_b").orderBy("score").rangeBetween(Window.unboundedPreceding, 0), Window.partitionBy(*g, "_b", "score")
    ranked = counts.select("*", *(F.sum(c).over(up_to).alias(f"{c}_to") for c in "pn"), *(F.sum(c).over(same).alias(f"{c}_at") for c in "pn"))
    dec = lambda c: F.col(c).cast(_DEC)
    per = ranked.groupBy(*g, "pert", "_b").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum(dec("p") * (dec("n_to") * 2 - dec("n_at"))).alias("won"),
        F.sum(dec("n") * (dec("p_at") - dec("p_to") * 2)).alias("lost"))
    buckets = counts.groupBy(*g, "_b").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    before, whole = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*g)
    buckets = buckets.select(*g, "_b", F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("n_before"),
                             (F.sum("bp").over(whole) - F.coalesce(F.sum("bp").over(before), F.lit(0))).alias("p_from"))
    inner = metrics.double_wins(tasks, [*g, "pert"]).select(*g, "pert", F.col("wins2").alias("inner2"))
    return per.join(buckets, [*g, "_b"]).groupBy(*g, "pert").agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"),
        F.sum(F.col("won") + dec("p") * dec("n_before") * 2).alias("won2"),
        F.sum(F.col("lost") + dec("n") * dec("p_from") * 2).alias("lost2")).join(inner, [*g, "pert"])


def scores_without_each_pert(aligned: DataFrame, perts: DataFrame) -> DataFrame:
    """(run_id, pert, score, score_without) for every run and every pert of ``perts (id, pert)``.

    ``aligned`` holds the runs' predictions next to the solution. A score is null where a task has one class.
    """
    tasks = metrics.binary_tasks(aligned).join(perts, "id")
    parts = materialize(_wins_by_pert(tasks))
    total = parts.groupBy("run_id", "task").agg(F.sum("positives").alias("all_p"), F.sum("negatives").alias("all_n"), F.sum("won2").alias("all_2"))
    every = perts.agg(F.collect_set("pert")).scalar()
    grid = total.select("*", F.explode(every).alias("pert")).join(parts, ["run_id", "task", "pert"], "left").na.fill(0)
    without = metrics.share_of_wins(F.col("all_2") - F.col("won2") - F.col("lost2") + F.col("inner2"),
                                    F.col("all_p") - F.col("positives"), F.col("all_n") - F.col("negatives"))
    grid = grid.select("run_id", "pert", "task", without.alias("without"),
                       metrics.share_of_wins(F.col("all_2"), F.col("all_p"), F.col("all_n")).alias("auroc"))
    task = lambda name, c: F.max(F.when(F.col("task") == name, F.col(c)))
    return grid.groupBy("run_id", "pert").agg(((task("de", "auroc") + task("dir", "auroc")) / 2).alias("score"),
                                              ((task("de", "without") + task("dir", "without")) / 2).alias("score_without"))


def compare_runs(solution: DataFrame, submissions: DataFrame, accepted: DataFrame, gene_pairs: DataFrame) -> DataFrame:
    """Score differences of all pairs of accepted runs, over the Public and Private rows together.

    ``stderr`` is the jackknife error over perts, null if a task loses a class without some pert. ``better`` names the run with the higher
    score if the difference is more than twice that error. Columns: run_a, run_b (run_a first in byte order), diff, stderr, better.
    """
    rows = submissions.join(accepted.select("run_id"), "run_id", "left_semi")
    perts = gene_pairs.groupBy("id").agg(F.min("pert").alias("pert")).join(solution.select("id").distinct(), "id", "left_semi")
    scores = scores_without_each_pert(metrics.align_predictions(solution, rows), perts)
    # a pert's list holds one entry per accepted run
    lists = scores.groupBy("pert").agg(F.array_sort(F.collect_list(F.struct("run_id", "score", "score_without"))).alias("_runs"))
    pairs = lists.select("_runs", F.posexplode("_runs").alias("_i", "a")).select(
        "a", F.explode(F.slice("_runs", F.col("_i") + 2, F.size("_runs"))).alias("b"))
    left = F.col("a.score_without") - F.col("b.score_without")
    n = F.count("*")
    spread = F.when(F.count(left) == n, F.sqrt((n - 1) * F.var_pop(left)))
    out = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.max(F.col("a.score") - F.col("b.score")).alias("diff"), spread.alias("stderr"))
    return out.withColumn("better", F.when(F.abs("diff") > 2 * F.col("stderr"), F.when(F.col("diff") > 0, F.col("run_a")).otherwise(F.col("run_b"))))
