"""Labelled pairs: ingest and clean-up, the benchmark parts, and profile reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import LABELS, is_valid_label, norm_key, norm_label
from effectlab.operators.metrics import TEST_USAGES

TRAIN_USAGE = "Train"


def train_rows(gene_pairs: DataFrame) -> DataFrame:
    return gene_pairs.filter(F.col("usage") == TRAIN_USAGE)


def test_rows(gene_pairs: DataFrame) -> DataFrame:
    return gene_pairs.filter(F.col("usage").isin(*TEST_USAGES))


def test_questions(gene_pairs: DataFrame) -> DataFrame:
    """One (id, pert, gene) per distinct test id (its smallest pert and gene when they disagree)."""
    return (test_rows(gene_pairs).groupBy("id")
            .agg(F.min(F.struct("pert", "gene")).alias("_q"))
            .select("id", "_q.pert", "_q.gene"))


def normalised_train(gene_pairs: DataFrame, valid_only: bool = True) -> DataFrame:
    """Training rows with labels trimmed and lower-cased, exact repeats once."""
    rows = train_rows(gene_pairs).withColumn("label", norm_label("label"))
    if valid_only:
        rows = rows.filter(is_valid_label("label"))
    return rows.select("id", "pert", "gene", "label", "usage").distinct()


def ingest_gene_pairs(gene_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) labelled pairs.

    A row is quarantined for a null or unknown label (``invalid_label``) or an id other than
    pert '_' gene (``bad_id``). An id whose remaining rows disagree in any column is ``conflicting``.
    An id with any quarantined row is held back whole (its other rows get ``id_quarantined``), so the
    returned and quarantined ids never overlap.
    """
    rows = (gene_pairs.select("id", "pert", "gene", norm_label("label").alias("label"), "usage").distinct())
    reason = (F.when(~F.coalesce(is_valid_label("label"), F.lit(False)), "invalid_label")
              .when(F.col("id") != F.concat_ws("_", "pert", "gene"), "bad_id"))
    rows = rows.withColumn("reason", reason)
    per_id = rows.groupBy("id").agg(
        F.count("*").alias("_versions"), F.count_if(F.col("reason").isNotNull()).alias("_bad"))
    rows = rows.join(per_id, "id")
    final_reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("_bad") > 0, F.lit("id_quarantined")),
        F.when(F.col("_versions") > 1, F.lit("conflicting")))
    rows = rows.withColumn("reason", final_reason).drop("_versions", "_bad")
    clean = rows.filter(F.col("reason").isNull()).drop("reason")
    quarantined = rows.filter(F.col("reason").isNotNull())
    return clean, quarantined


def benchmark_parts(clean: DataFrame) -> dict[str, DataFrame]:
    """The training, question and solution tables of a cleaned pair table."""
    return {
        "train": clean.filter(F.col("usage") == TRAIN_USAGE),
        "questions": clean.filter(F.col("usage").isin(*TEST_USAGES)).select("id", "pert", "gene"),
        "solution": clean.filter(F.col("usage").isin(*TEST_USAGES)).select("id", "label", "usage"),
    }


def label_distribution(gene_pairs: DataFrame) -> DataFrame:
    """Label counts and shares per usage, with the mover share and the up share among movers."""
    rows = gene_pairs.select("id", "pert", "gene", norm_label("label").alias("label"), "usage").distinct()
    counts = rows.groupBy("usage", "label").agg(F.count("*").alias("n"))
    totals = rows.groupBy("usage").agg(
        F.count("*").alias("_t"),
        F.count_if(F.col("label").isin("up", "down")).alias("_m"),
        F.count_if(F.col("label") == "up").alias("_u"))
    return counts.join(totals, "usage").select(
        "usage", "label", "n", (F.col("n") / F.col("_t")).alias("share"),
        (F.col("_m") / F.col("_t")).alias("mover_share"),
        F.when(F.col("_m") > 0, F.col("_u") / F.col("_m")).alias("up_share_of_movers"))


def dataset_profile(gene_pairs: DataFrame) -> DataFrame:
    """Rows, distinct perts and genes, possible pairs and density per usage and over all rows."""
    rows = gene_pairs.distinct()
    tagged = rows.select("pert", "gene", F.explode(F.array(F.col("usage"), F.lit("all"))).alias("usage"))
    prof = tagged.groupBy("usage").agg(F.count("*").alias("rows"), F.count_distinct("pert").alias("perts"),
                                       F.count_distinct("gene").alias("genes"))
    possible = F.col("perts") * F.col("genes")
    return prof.select("usage", "rows", "perts", "genes", possible.alias("possible_pairs"),
                       (F.col("rows") / possible).alias("density"))


class LeakError(ValueError):
    """Training and test sides share keys."""


def split_overlap(gene_pairs: DataFrame, strict_kinds=()) -> DataFrame:
    """Distinct perts and genes on the training side, the test side and both."""
    side = F.when(F.col("usage") == TRAIN_USAGE, "train").when(F.col("usage").isin(*TEST_USAGES), "test")
    keys = (gene_pairs.select(side.alias("side"),
                              F.explode(F.array(F.struct(F.lit("pert").alias("kind"), norm_key("pert").alias("key")),
                                                F.struct(F.lit("gene").alias("kind"), norm_key("gene").alias("key"))))
                              .alias("k"))
            .filter(F.col("side").isNotNull()).select("side", "k.kind", "k.key").distinct())
    per_key = keys.groupBy("kind", "key").agg(
        F.max(F.col("side") == "train").alias("_tr"), F.max(F.col("side") == "test").alias("_te"))
    out = per_key.groupBy("kind").agg(
        F.count_if("_tr").alias("train_keys"), F.count_if("_te").alias("test_keys"),
        F.count_if(F.col("_tr") & F.col("_te")).alias("shared"))
    if strict_kinds:
        leaks = out.filter(F.col("kind").isin(*strict_kinds) & (F.col("shared") > 0)).collect()
        if leaks:
            raise LeakError(", ".join(f"{r['kind']}: {r['shared']} shared" for r in leaks))
    return out


def summarize_by_pert(gene_pairs: DataFrame, max_genes: int = 30) -> DataFrame:
    """Per pert: rows per label and the first ``max_genes`` distinct genes of each label."""
    rows = normalised_train(gene_pairs).withColumn("pert", norm_key("pert"))
    counts = rows.groupBy("pert").agg(*[F.count_if(F.col("label") == lab).alias(f"n_{lab}") for lab in LABELS])
    genes = rows.select("pert", "label", "gene").distinct()
    w = Window.partitionBy("pert", "label").orderBy("gene")
    firsts = (genes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_genes)
              .groupBy("pert").agg(*[
                  F.array_sort(F.collect_list(F.when(F.col("label") == lab, F.col("gene")))).alias(f"{lab}_genes")
                  for lab in LABELS]))
    return counts.join(firsts, "pert").select("pert", *[f"n_{lab}" for lab in LABELS],
                                              *[f"{lab}_genes" for lab in LABELS])


def summarize_by_gene(gene_pairs: DataFrame) -> DataFrame:
    """Per gene: training rows and every (pert, label) observed for it, sorted."""
    rows = normalised_train(gene_pairs).withColumn("gene", norm_key("gene"))
    return rows.groupBy("gene").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct("pert", "label"))).alias("effects"))


def pert_balance(gene_pairs: DataFrame, max_movers: int = 9) -> DataFrame:
    """Per usage and pert: rows, label counts and whether the pert breaks the mover cap.

    The benchmark keeps about twenty genes per pert with at most ``max_movers`` movers; this report
    finds perts that break that shape. Labels are trimmed and lower-cased; exact repeats count once.
    """
    rows = gene_pairs.select("id", "pert", "gene", norm_label("label").alias("label"), "usage").distinct()
    per = rows.groupBy("usage", norm_key("pert").alias("pert")).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col("label") == lab).alias(lab) for lab in LABELS],
        F.count_if(~F.coalesce(is_valid_label("label"), F.lit(False))).alias("invalid"))
    movers = F.col("up") + F.col("down")
    return per.select("usage", "pert", "rows", movers.alias("movers"), *LABELS, "invalid",
                      (movers > max_movers).alias("over_mover_cap"))
