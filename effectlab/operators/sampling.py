"""Reproducible samples, shuffles, caps and blocked splits.

Row choice follows a seeded hash of the row's content, so a sample depends on the seed and the data
only, never on partitioning or file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import is_valid_label, norm_label, seeded_hash
from effectlab.functions.ranking import bucketed_row_number
from effectlab.operators.pairs import test_rows, train_rows

DEFAULT_SEEDS = (42, 43, 44)

# Largest literal row bound for which Spark cuts each group to its top rows before the shuffle
# (spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default).
PARTIAL_TOP_K = 1000


def train_strata(gene_pairs: DataFrame) -> DataFrame:
    return train_rows(gene_pairs).select("id", "pert", "gene", norm_label("label").alias("label")).distinct()


def allocate_quotas(strata: DataFrame, n: int = 150, label_col: str = "label") -> DataFrame:
    """Share ``min(n, rows)`` places among labels by largest remainder.

    ideal = count / total * m; each label gets floor(ideal), and the leftover places go by fractional
    part, then count (both descending), then label (null last). The label table is as small as the
    number of distinct labels, so its windows are cheap.
    """
    counts = strata.groupBy(F.col(label_col).alias("label")).agg(F.count("*").alias("count"))
    if n <= 0:
        return counts.limit(0).select("label", "count", F.lit(0.0).alias("ideal"), F.lit(0).cast("bigint").alias("quota"))
    whole = Window.partitionBy(F.lit(1))
    total = F.sum("count").over(whole)
    m = F.least(F.lit(n).cast("bigint"), total)
    with_ideal = counts.withColumn("ideal", F.col("count").cast("double") / total.cast("double") * m.cast("double"))
    with_base = with_ideal.withColumn("_base", F.floor("ideal").cast("bigint")).withColumn("_m", m)
    left = F.col("_m") - F.sum("_base").over(whole)
    order = Window.partitionBy(F.lit(1)).orderBy(
        (F.col("ideal") - F.col("_base")).desc(), F.col("count").desc(), F.col("label").asc_nulls_last())
    ranked = with_base.withColumn("_left", left).withColumn("_r", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)
    return ranked.select("label", "count", "ideal", quota.cast("bigint").alias("quota"))


def stratified_sample(strata: DataFrame, n: int = 150, seed=42, label_col: str = "label",
                      content_cols=("id", "pert", "gene", "label")) -> DataFrame:
    """Exactly the quota of each label, drawn by seeded hash; ``position`` is a seeded order 1..m."""
    quotas = allocate_quotas(strata, n, label_col).select(F.col("label").alias("_lab"), "quota")
    hashed = strata.withColumn("_h", seeded_hash(seed, *content_cols)).withColumn("_lab", F.col(label_col))
    if n <= PARTIAL_TOP_K:
        # no quota exceeds n: with a literal bound Spark keeps n rows per label in every map task
        # before the shuffle, so even a label holding most rows ships little
        w = Window.partitionBy("_lab").orderBy("_h", *content_cols)
        ranked = hashed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    else:
        ranked = bucketed_row_number(hashed, ["_lab"], "_h", list(content_cols))
    chosen = (ranked.join(quotas, ranked["_lab"].eqNullSafe(quotas["_lab"]))
              .filter(F.col("_rank") <= F.col("quota")).drop(quotas["_lab"]))
    chosen = chosen.select(*strata.columns).withColumn("_o", seeded_hash(f"{seed}:order", *content_cols))
    out = bucketed_row_number(chosen, [], "_o", list(content_cols), out="position")
    return out.drop("_o")


def seeded_shuffle(gene_pairs: DataFrame, seed=42) -> DataFrame:
    """Test questions in a reproducible random order: position is a permutation of 1..rows."""
    rows = test_rows(gene_pairs).select("id", "pert", "gene", "usage").distinct()
    hashed = rows.withColumn("_h", seeded_hash(seed, "id", "pert", "gene", "usage"))
    return bucketed_row_number(hashed, [], "_h", ["id", "pert", "gene", "usage"], out="position").drop("_h")


def cap_rows(gene_pairs: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` rows of each usage by id, then label (null first).

    Rows equal in id and label are ordered by pert and gene. The literal limit lets Spark keep only
    n rows per usage in each map task before the shuffle.
    """
    rows = gene_pairs.select("id", "pert", "gene", "label", "usage").distinct()
    w = Window.partitionBy("usage").orderBy(F.col("id").asc(), F.col("label").asc_nulls_first(),
                                            F.col("pert").asc_nulls_first(), F.col("gene").asc_nulls_first())
    return (rows.withColumn("position", F.row_number().over(w).cast("bigint"))
            .filter(F.col("position") <= n)
            .select("usage", "position", "id", "pert", "gene", "label"))


def sample_fewshot(gene_pairs: DataFrame, seeds=DEFAULT_SEEDS, k: int = 2) -> DataFrame:
    """Per seed, up to ``k`` training rows of each label, then a seeded order of the seed's examples."""
    rows = (train_rows(gene_pairs).select("id", "pert", "gene", norm_label("label").alias("label"))
            .filter(is_valid_label("label")).distinct())
    per_seed = rows.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
    per_seed = per_seed.withColumn("_h", seeded_hash(F.col("seed"), "id", "pert", "gene", "label"))
    w = Window.partitionBy("seed", "label").orderBy("_h", "id", "pert", "gene")
    picked = per_seed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    picked = picked.withColumn("_o", seeded_hash(F.concat(F.col("seed").cast("string"), F.lit(":order")),
                                                 "id", "pert", "gene", "label"))
    w2 = Window.partitionBy("seed").orderBy("_o", "id", "label")
    return picked.select("seed", F.row_number().over(w2).alias("position"), "id", "pert", "gene", "label")


def _held_keys(rows: DataFrame, key: str, seed, frac: float) -> DataFrame:
    keys = rows.select(key).distinct().withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked = bucketed_row_number(keys, [], "_h", [key])
    n_keys = keys.agg(F.count("*")).scalar()
    return (ranked.filter(F.col("_rank") <= F.floor(n_keys * frac))
            .select(key, F.lit(True).alias(f"_{key}_held")))


def blocked_split(rows: DataFrame, seed=0, frac_perts: float = 0.25, frac_genes: float = 0.3) -> DataFrame:
    """Hold out floor(frac * keys) perts and genes: eval rows have both held out, dev rows neither."""
    perts = _held_keys(rows, "pert", seed, frac_perts)
    genes = _held_keys(rows, "gene", seed, frac_genes)
    tagged = rows.join(perts, "pert", "left").join(genes, "gene", "left")
    p = F.coalesce(F.col("_pert_held"), F.lit(False))
    g = F.coalesce(F.col("_gene_held"), F.lit(False))
    split = F.when(p & g, "eval").when(~p & ~g, "dev")
    cols = [c for c in rows.columns]
    return tagged.withColumn("split", split).filter(F.col("split").isNotNull()).select(*cols, "split")


def blocked_split_of_training(gene_pairs: DataFrame, seed=0, frac_perts: float = 0.25,
                              frac_genes: float = 0.3) -> DataFrame:
    rows = train_rows(gene_pairs).select("id", "pert", "gene", "label").distinct()
    return blocked_split(rows, seed, frac_perts, frac_genes)
