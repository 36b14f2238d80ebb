"""From raw effect statistics to a benchmark of labelled pairs.

Steps: clean and de-duplicate measurements, label them by significance and fold change, keep one
labelled row per pair, choose eligible perts, split perts and genes into disjoint pools, keep the
strongest movers per pert and draw matching negatives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import LABELS, norm_key, seeded_hash, strip_ws
from effectlab.functions.ranking import bucketed_row_number
from effectlab.session import materialize

# Significance and fold-change thresholds of the benchmark's labels.
FDR_THRESHOLD = 0.05
LOG2FC_THRESHOLD = math.log2(1.5)


def label_effect(fdr, log2fc) -> Column:
    """up / down / none by FDR < 0.05 and |log2FC| >= log2(1.5); null when a statistic is missing."""
    fdr_c = F.col(fdr) if isinstance(fdr, str) else fdr
    lfc = F.col(log2fc) if isinstance(log2fc, str) else log2fc
    significant = fdr_c < FDR_THRESHOLD
    return (F.when(fdr_c.isNull() | lfc.isNull() | F.isnan(lfc), F.lit(None).cast("string"))
            .when(significant & (lfc >= LOG2FC_THRESHOLD), "up")
            .when(significant & (lfc <= -LOG2FC_THRESHOLD), "down")
            .otherwise("none"))


def _normalised(raw: DataFrame) -> DataFrame:
    return raw.withColumn("pert", norm_key("pert")).withColumn("gene", norm_key("gene"))


def quarantine_reason() -> Column:
    """Why an effect row is unusable (null when it is good); the first failing rule names it."""
    gene, fdr, lfc = F.col("gene"), F.col("fdr"), F.col("log2fc")
    return (F.when(gene.isNull() | (strip_ws(gene) == ""), "missing_gene")
            .when(fdr.isNull() | (fdr < 0) | (fdr > 1) | F.isnan(fdr), "bad_fdr")
            .when(lfc.isNull() | F.isnan(lfc), "bad_log2fc"))


def _latest(df: DataFrame, keys, order=("measured_at", "loaded_at", "effect_id"), count_col=None) -> DataFrame:
    """Latest row per key by ``order`` (descending), as a partial aggregate instead of a window."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    agg = [F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_top")]
    if count_col:
        # distinct ids of one key are few (its versions), so a set per key is small
        agg.append(F.size(F.collect_set("effect_id")).cast("bigint").alias(count_col))
    res = df.groupBy(*keys).agg(*agg)
    return res.select(*keys, *[F.col("_top")[c].alias(c) for c in list(order) + payload],
                      *([count_col] if count_col else []))


def good_effects(raw: DataFrame) -> DataFrame:
    """The usable effect rows with normalised symbols, re-delivered copies included."""
    return _normalised(raw).filter(quarantine_reason().isNull())


def ingest_screen_effects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean raw effect rows: (kept, quarantined).

    kept: one row per (screen_id, pert, gene), the latest good measurement (measured_at, then
    loaded_at, then effect_id), with n_versions = distinct good effect_ids of the key.
    quarantined: every distinct bad row with its reason.
    """
    rows = _normalised(raw).withColumn("reason", quarantine_reason())
    # re-delivered copies are identical: they cannot change the latest row, and the version count is
    # a count of distinct ids, so only the quarantined rows need an explicit de-duplication
    bad = rows.filter(F.col("reason").isNotNull()).dropDuplicates(["effect_id"])
    good = rows.filter(F.col("reason").isNull()).drop("reason")
    kept = _latest(good.select("effect_id", "screen_id", "pert", "gene", "log2fc", "fdr", "base_mean",
                               "measured_at", "loaded_at"),
                   ["screen_id", "pert", "gene"], count_col="n_versions")
    kept = kept.select("effect_id", "screen_id", "pert", "gene", "log2fc", "fdr", "base_mean",
                       "measured_at", "loaded_at", "n_versions")
    return kept, bad


def label_screen_effects(raw: DataFrame) -> DataFrame:
    """Every distinct measurement with its label."""
    rows = _normalised(raw.dropDuplicates(["effect_id"]))
    return rows.select("effect_id", "screen_id", "pert", "gene", "log2fc", "fdr",
                       label_effect("fdr", "log2fc").alias("label"))


def screen_agreement(raw: DataFrame) -> DataFrame:
    """Per screen: how often its labels agree with the verdict of other screens that measured the same pairs.

    The verdict is the most frequent label of the others; there is none if labels share first place. Columns: screen_id, rows, shared (rows that
    another screen has, too), compared (with a verdict), agreeing, reversed (up against down), agreement (null if nothing was compared).
    """
    kept, _ = ingest_screen_effects(raw)
    rows = kept.select("screen_id", "pert", "gene", label_effect("fdr", "log2fc").alias("label"))
    pair = Window.partitionBy("pert", "gene")  # one row per screen
    others = lambda label: F.count_if(F.col("label") == label).over(pair) - (F.col("label") == label).cast("int")
    rows = rows.select("screen_id", "label", *(others(label).alias(label) for label in LABELS))
    first = lambda label: F.greatest(*(F.col(o) for o in LABELS if o != label)) < F.col(label)
    verdict = F.coalesce(*(F.when(first(label), label) for label in LABELS))
    rows = rows.select("screen_id", "label", (F.col("up") + F.col("down") + F.col("none") > 0).alias("shared"), verdict.alias("verdict"))
    opposite = F.when(F.col("label") == "up", "down").when(F.col("label") == "down", "up")
    out = rows.groupBy("screen_id").agg(
        F.count("*").alias("rows"), F.count_if("shared").alias("shared"), F.count("verdict").alias("compared"),
        F.count_if(F.col("label") == F.col("verdict")).alias("agreeing"), F.count_if(opposite == F.col("verdict")).alias("reversed"))
    return out.withColumn("agreement", F.when(F.col("compared") > 0, F.col("agreeing") / F.col("compared")))


def build_labelled_pairs(raw: DataFrame) -> DataFrame:
    """One labelled row per (pert, gene) from its latest valid measurement across screens."""
    rows = _normalised(raw).withColumn("reason", quarantine_reason())
    good = rows.filter(F.col("reason").isNull()).select(
        "pert", "gene", "fdr", "log2fc", "effect_id", "measured_at", "loaded_at")
    latest = _latest(good, ["pert", "gene"], count_col="n_measurements")
    return latest.select(F.concat_ws("_", "pert", "gene").alias("id"), "pert", "gene", "fdr", "log2fc",
                         label_effect("fdr", "log2fc").alias("label"), "effect_id", "n_measurements")


def eligible_perts(pairs: DataFrame, min_movers: int = 9) -> DataFrame:
    """Perts with at least ``min_movers`` pairs labelled up or down."""
    per = pairs.groupBy("pert").agg(
        F.count_if(F.col("label") == "up").alias("up"),
        F.count_if(F.col("label") == "down").alias("down"),
        F.count("*").alias("pairs"))
    per = per.withColumn("movers", F.col("up") + F.col("down"))
    return per.filter(F.col("movers") >= min_movers).select("pert", "movers", "up", "down", "pairs")


def top_effects(pairs: DataFrame, eligible: DataFrame, k: int = 9) -> DataFrame:
    """Up to ``k`` movers per eligible pert, lowest FDR first, then gene.

    ``rank <= k`` with a literal ``k`` lets Spark keep only the top rows of each pert in every map
    task before the shuffle, so a pert that holds much of the table costs k rows per task.
    """
    movers = pairs.filter(F.col("label").isin("up", "down")).join(eligible.select("pert"), "pert", "left_semi")
    w = Window.partitionBy("pert").orderBy(F.col("fdr").asc(), F.col("gene").asc())
    return (movers.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("id", "pert", "gene", "label", "fdr", "log2fc", "rank"))


def _pool_of_keys(pairs: DataFrame, key: str, seed, val_frac: float, test_frac: float) -> DataFrame:
    """Assign each distinct key to val, test or train by its seeded-hash rank."""
    keys = pairs.select(key).distinct().withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked = bucketed_row_number(keys, [], "_h", [key])
    total = keys.agg(F.count("*")).scalar()
    n_val = F.floor(total * val_frac)
    n_test = F.floor(total * test_frac)
    pool = (F.when(F.col("_rank") <= n_val, "val").when(F.col("_rank") <= n_val + n_test, "test")
            .otherwise("train"))
    return ranked.select(key, pool.alias(f"_{key}_pool"))


def disjoint_split(pairs: DataFrame, seed=42, pert_fracs=(0.1, 0.1), gene_fracs=(0.2, 0.2)) -> DataFrame:
    """Perts 80/10/10 and genes 60/20/20 to train/val/test; keep pairs whose two pools agree."""
    perts = _pool_of_keys(pairs, "pert", seed, *pert_fracs)
    genes = _pool_of_keys(pairs, "gene", seed, *gene_fracs)
    joined = pairs.join(perts, "pert").join(genes, "gene")
    return (joined.filter(F.col("_pert_pool") == F.col("_gene_pool"))
            .select("id", "pert", "gene", "label", F.col("_pert_pool").alias("split")))


def sample_negatives(pairs: DataFrame, positives: DataFrame, seed=42, max_abs_log2fc: float = 0.25,
                     rows_per_pert: int = 20) -> DataFrame:
    """Negatives for a benchmark: ``none`` pairs with small fold change.

    First each gene gets as many negatives as it has positives (other perts' pairs with that gene),
    then each pert is topped up to ``rows_per_pert`` rows. Candidates come from the perts of
    ``positives`` and are drawn in seeded-hash order; a pert or gene short of candidates takes all.
    ``pairs`` may carry a ``split`` column; negatives then stay within their pair's split.
    Columns: id, pert, gene, label, fdr, log2fc, step ('gene' or 'pert').
    """
    extra = ["split"] if "split" in pairs.columns and "split" in positives.columns else []
    cand = (pairs.filter((F.col("label") == "none") & (F.abs(F.col("log2fc")) < max_abs_log2fc))
            .join(positives.select("pert", *extra).distinct(), ["pert"] + extra, "left_semi")
            .withColumn("_h", seeded_hash(seed, F.col("id"))))
    # The limits differ per gene, so Spark cannot cut each gene to its top rows before the shuffle; the
    # ranks are bucketed by the seeded hash instead, so a gene holding a large share of the candidates is
    # numbered by many tasks (same numbers as a plain row_number).
    gene_need = positives.groupBy("gene", *extra).agg(F.count("*").alias("_need"))
    by_gene = bucketed_row_number(cand.join(gene_need, ["gene"] + extra), ["gene", *extra], "_h", ["id"])
    first = by_gene.filter(F.col("_rank") <= F.col("_need")).drop("_rank", "_need")
    have = (positives.select("pert", *extra, F.lit(1).alias("_one"))
            .unionByName(first.select("pert", *extra, F.lit(1).alias("_one")))
            .groupBy("pert", *extra).agg(F.count("*").alias("_have")))
    rest = cand.join(first.select("id"), "id", "left_anti").join(have, ["pert"] + extra)
    # no pert needs more than rows_per_pert rows: with that literal each map task sends only so many per pert
    first_rows = F.row_number().over(Window.partitionBy("pert", *extra).orderBy("_h", "id"))
    second = (rest.withColumn("_rank", first_rows).filter(F.col("_rank") <= rows_per_pert)
              .filter(F.col("_rank") <= F.lit(rows_per_pert) - F.col("_have")))
    cols = ["id", "pert", "gene", "label", "fdr", "log2fc"] + extra
    return (first.select(*cols, F.lit("gene").alias("step"))
            .unionByName(second.select(*cols, F.lit("pert").alias("step"))))


def build_benchmark_pairs(raw: DataFrame, seed=42, min_movers: int = 9, k: int = 9,
                          max_abs_log2fc: float = 0.25, rows_per_pert: int = 20) -> DataFrame:
    """Whole build: labels, eligible perts, disjoint splits, top movers, sampled negatives.

    Columns: id, pert, gene, label, split, kind ('positive' or 'negative').
    """
    pairs = materialize(build_labelled_pairs(raw))
    eligible = eligible_perts(pairs, min_movers)
    split = disjoint_split(pairs.join(eligible.select("pert"), "pert", "left_semi"), seed)
    with_stats = materialize(split.join(pairs.select("id", "fdr", "log2fc"), "id"))
    movers = with_stats.filter(F.col("label").isin("up", "down"))
    w = Window.partitionBy("pert").orderBy(F.col("fdr").asc(), F.col("gene").asc())
    positives = movers.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
    negatives = sample_negatives(with_stats, positives, seed, max_abs_log2fc, rows_per_pert)
    cols = ["id", "pert", "gene", "label", "split"]
    return (positives.select(*cols, F.lit("positive").alias("kind"))
            .unionByName(negatives.select(*cols, F.lit("negative").alias("kind"))))
