"""Experiments: scores over several blocked splits, a leaderboard, an experiment history and
end-to-end evaluation of prompt variants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.answers import with_tagged_answer
from effectlab.functions.columns import LABELS, UNLABELLED_PAIR, norm_label, parse_count, seeded_hash
from effectlab.functions.ranking import bucketed_row_number
from effectlab.operators import metrics, prompts, responses
from effectlab.operators.inference import DEFAULT_SEEDS, batch_infer
from effectlab.operators.pairs import test_rows, train_rows
from effectlab.session import materialize

METRICS = ("de_auroc", "dir_auroc", "score")


def _held_out_per_seed(keys: DataFrame, key: str, seeds, frac: float) -> DataFrame:
    """(split_seed, key) of the floor(frac * keys) held-out keys of every split seed."""
    per = (keys.select(key).distinct()
           .withColumn("split_seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds]))))
    per = per.withColumn("_h", seeded_hash(F.col("split_seed"), F.col(key)))
    ranked = bucketed_row_number(per, ["split_seed"], "_h", [key])
    n = keys.select(key).distinct().agg(F.count("*")).scalar()
    return ranked.filter(F.col("_rank") <= F.floor(n * frac)).select("split_seed", key)


def multi_split_summary(gene_pairs: DataFrame, submissions: DataFrame, split_seeds=(0, 1, 2),
                        frac_perts: float = 0.25, frac_genes: float = 0.3) -> DataFrame:
    """Mean and sample deviation of DE AUROC, DIR AUROC and score over blocked splits of the solution.

    Each split keeps the solution rows whose pert and gene are both held out; a split where a task of a
    run holds one class is skipped for that run.
    """
    solution = metrics.solution_rows(gene_pairs)
    keys = test_rows(gene_pairs).select("id", "pert", "gene").distinct()
    perts = _held_out_per_seed(keys, "pert", split_seeds, frac_perts)
    genes = _held_out_per_seed(keys, "gene", split_seeds, frac_genes)
    eval_ids = (keys.join(perts.hint(metrics.SHUFFLED), "pert").join(genes.hint(metrics.SHUFFLED), ["gene", "split_seed"])
                .select("split_seed", "id").distinct())
    aligned = metrics.align_predictions(solution, submissions)
    tasks = metrics.binary_tasks(aligned).join(eval_ids.hint(metrics.SHUFFLED), "id")
    per_split = metrics.auroc(tasks, group_cols=("run_id", "split_seed", "task"))
    wide = per_split.groupBy("run_id", "split_seed").agg(
        F.max(F.when(F.col("task") == "de", F.col("auroc"))).alias("de_auroc"),
        F.max(F.when(F.col("task") == "dir", F.col("auroc"))).alias("dir_auroc"))
    scored = (wide.filter(F.col("de_auroc").isNotNull() & F.col("dir_auroc").isNotNull())
              .withColumn("score", (F.col("de_auroc") + F.col("dir_auroc")) / 2))
    runs = submissions.select("run_id").distinct()
    long = scored.select("run_id", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                     for m in METRICS])))
    stats = long.groupBy("run_id", "metric").agg(F.count("*").alias("splits"), F.avg("value").alias("mean"),
                                                 F.stddev_samp("value").alias("stddev"))
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    return grid.join(stats, ["run_id", "metric"], "left").select(
        "run_id", "metric", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"), "mean",
        F.when(F.col("splits") >= 2, F.col("stddev")).alias("stddev"))


def leaderboard(solution: DataFrame, submissions: DataFrame, usage: str = "Private") -> DataFrame:
    """Valid runs of one part ranked by score; tokens and tool calls are shown but do not rank."""
    scores = metrics.score_submission(solution, submissions).filter((F.col("usage") == usage) & F.col("valid"))
    subs = metrics.submission_rows_once(submissions).join(solution.select("id").distinct().hint(metrics.SHUFFLED), "id", "left_semi")
    usage_sums = subs.groupBy("run_id").agg(F.max("track").alias("track"),
                                            F.sum(parse_count("tokens_used")).alias("tokens_used"),
                                            F.sum(parse_count("num_tool_calls")).alias("tool_calls"))
    ranked = scores.join(usage_sums, "run_id", "left").withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("score").desc())).cast("int"))
    zero = F.lit(0).cast("bigint")
    return ranked.select("run_id", "track", "score", "rank", F.coalesce("tokens_used", zero).alias("tokens_used"),
                         F.coalesce("tool_calls", zero).alias("tool_calls"))


def final_standings(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """All runs of a final scoring: scores and ranks of those that are valid on both parts, and why the others are not.

    The error is that of the Public part, or else of the Private one. Runs with one score share a rank; tokens and tool calls don't affect it.
    """
    scores = metrics.score_submission(solution, submissions)
    part = lambda usage: F.max(F.when(F.col("usage") == usage, F.struct("valid", "score", "error"))).alias(usage)
    parts = scores.groupBy("run_id").agg(part("Public"), part("Private"))
    known = solution.select("id").distinct().withColumn("_known", F.lit(True)).hint(metrics.SHUFFLED)
    counted = metrics.submission_rows_once(submissions).join(known, "id", "left")
    total = lambda c: F.coalesce(F.sum(F.when(F.col("_known"), parse_count(c))), F.lit(0)).cast("bigint")
    spent = counted.groupBy("run_id").agg(F.max("track").alias("track"), total("tokens_used").alias("tokens_used"), total("num_tool_calls").alias("tool_calls"))
    accepted = F.coalesce(F.col("Public.valid") & F.col("Private.valid"), F.lit(False))
    rows = spent.join(parts, "run_id", "left").withColumns({
        "accepted": accepted, "error": F.when(~accepted, F.coalesce("Public.error", "Private.error", F.lit("missing_part"))),
        "public_score": F.when(accepted, F.col("Public.score")), "private_score": F.when(accepted, F.col("Private.score"))})
    # a row per run; those without a score come last and take no rank
    rank = lambda score: F.when(F.col("accepted"), F.rank().over(Window.orderBy(F.desc_nulls_last(score)))).cast("int")
    return rows.select("run_id", "track", "accepted", "error", "public_score", "private_score", rank("public_score").alias("public_rank"),
                       rank("private_score").alias("private_rank"), "tokens_used", "tool_calls")


def score_stored_runs(solution: DataFrame, model_responses: DataFrame, seeds=DEFAULT_SEEDS) -> DataFrame:
    """Compare stored runs by score and tokens, whatever format their answers have.

    Every response is read where it lies, and only its prediction is shuffled: from log-probabilities if it has them, else from a JSON object,
    else from its answer tag or text. A question's prediction is the mean over ``seeds``; a seed without a readable response gives the fallback
    pair. Columns: run_id, questions (asked ones of the solution), answered (with a readable seed), de_auroc, dir_auroc, score (null if a task has
    one class), total_tokens (of all readable responses, superseded ones included).
    """
    read = responses.parse_completions(model_responses.withColumn("_text", F.when(F.col("call_ok"), F.col("completion"))), "_text")
    read = read.withColumn("_ok", F.col("_text").isNotNull())
    about = ("run_id", "id", "seed", "requested_at", "_ok", "parse_ok", "total_tokens", "has_logprobs")
    read = responses.json_predictions(read, keep=(*about, "reasoning", "content", "_lp")).withColumn("_json", F.when(
        F.col("parsed") & ~F.coalesce("has_logprobs", F.lit(False)), F.struct(F.col("prediction_up").alias("up"), F.col("prediction_down").alias("down"))))
    read = responses.logprob_predictions(read, keep=(*about, "_json"))
    known = F.col("_ok") & F.coalesce("parse_ok", F.lit(False))
    pair = F.when(known, F.coalesce("_json", F.struct(F.col("prediction_up").alias("up"), F.col("prediction_down").alias("down"))))
    # copies of a response are equal: they change neither the latest response nor the set of token counts
    per_seed = read.groupBy("run_id", "id", "seed").agg(
        F.max(F.struct("_ok", "requested_at", "response_id", pair.alias("pair")))["pair"].alias("pair"),
        F.collect_set(F.when(known, F.struct("response_id", "total_tokens"))).alias("_counts"))
    tokens = F.aggregate("_counts", F.lit(0).cast("bigint"), lambda a, c: a + c["total_tokens"])
    of_seed = lambda s: F.max(F.when(F.col("seed") == s, F.col("pair")))
    asked = per_seed.groupBy("run_id", "id").agg(F.sum(tokens).alias("tokens"), F.array(*(of_seed(s) for s in sorted(seeds))).alias("_pairs"))
    mean = lambda part, default: F.aggregate("_pairs", F.lit(0.0), lambda a, x: a + F.coalesce(x[part], F.lit(default))) / len(seeds)
    asked = asked.join(solution.select("id", "label"), "id", "left").select(
        "run_id", "id", "label", "tokens", F.exists("_pairs", lambda x: x.isNotNull()).alias("answered"),
        mean("up", UNLABELLED_PAIR[0]).alias("prediction_up"), mean("down", UNLABELLED_PAIR[1]).alias("prediction_down"))
    asked = materialize(asked)
    tasks = metrics.binary_tasks(asked.withColumns({"matched": F.col("label").isNotNull(), "usage": F.lit("all")}))
    wide = metrics.auroc(tasks, group_cols=("run_id", "task")).groupBy("run_id").agg(
        F.max(F.when(F.col("task") == "de", F.col("auroc"))).alias("de"), F.max(F.when(F.col("task") == "dir", F.col("auroc"))).alias("dir"))
    runs = asked.groupBy("run_id").agg(F.count("label").alias("questions"), F.count_if(F.col("answered") & F.col("label").isNotNull()).alias("answered"),
                                       F.sum("tokens").alias("total_tokens"))
    both = F.col("de").isNotNull() & F.col("dir").isNotNull()
    return runs.join(wide, "run_id", "left").select(
        "run_id", "questions", "answered", F.when(both, F.col("de")).alias("de_auroc"), F.when(both, F.col("dir")).alias("dir_auroc"),
        F.when(both, (F.col("de") + F.col("dir")) / 2).alias("score"), "total_tokens")


HISTORY_SCHEMA = "version string, run_id string, usage string, score double, de_auroc double, dir_auroc double, notes string"


def experiment_log(history: DataFrame | None, scores: DataFrame, version: str, notes: str,
                   run_id: str | None = None) -> DataFrame:
    """The history with one row per usage of the run appended; the same (version, run) is replaced."""
    picked = scores if run_id is None else scores.filter(F.col("run_id") == run_id)
    new = picked.select(F.lit(version).alias("version"), "run_id", "usage", "score", "de_auroc", "dir_auroc",
                        F.lit(notes).alias("notes"))
    if history is None:
        return new
    kept = history.join(new.select("version", "run_id").distinct(), ["version", "run_id"], "left_anti")
    return kept.select(*new.columns).unionByName(new)


def asks_for_json(body: Column) -> Column:
    """Whether a template names the fields of a JSON answer."""
    return body.rlike(r"\b(prediction|p)_(up|down)\b")


def evaluate_prompts(gene_pairs: DataFrame, templates: DataFrame, model_factory: Callable,
                     split_seeds=(0,), frac_perts: float = 0.25, frac_genes: float = 0.3,
                     part: str = "eval", run_prefix: str = "eval", max_retries: int = 2,
                     backoff: tuple[float, ...] = (1.0, 2.0)) -> DataFrame:
    """Render every template for the rows of blocked training splits, infer, extract and score.

    Answers to a template that asks for JSON are read from their last usable object, others by answer tag,
    then by free-text cues, so variants with different formats compare in one run. Each (template, split seed) is scored with DE and DIR AUROC. Columns: template_id, split_seed, rows, parsed, de_auroc,
    dir_auroc, score.
    """
    from effectlab.operators.sampling import blocked_split

    base = train_rows(gene_pairs).select("id", "pert", "gene", "label").distinct()
    splits = None
    for s in split_seeds:
        part_rows = blocked_split(base, seed=s, frac_perts=frac_perts, frac_genes=frac_genes)
        part_rows = part_rows.filter(F.col("split") == part).withColumn("split_seed", F.lit(int(s)))
        splits = part_rows if splits is None else splits.unionByName(part_rows)
    # The splits are read for the questions and again for their labels, so they are drawn once.
    splits = materialize(splits)
    questions = splits.select("id", "pert", "gene").distinct()
    rendered = prompts.render_prompts(questions, templates)
    run_of = F.concat(F.lit(run_prefix + "-t"), F.col("template_id").cast("string")).alias("run_id")
    requests = rendered.select(run_of, "id", F.lit(42).alias("seed"), "prompt")
    # Model calls have side effects: materialise them once in the shared checkpoint folder.
    answers = materialize(batch_infer(requests, model_factory, max_retries=max_retries, backoff=backoff))
    latest = responses.latest_responses(answers).join(templates.select(run_of, "template_id").distinct(), "run_id")
    latest = latest.join(templates.select("template_id", asks_for_json(F.col("body")).alias("_json")), "template_id")
    flat = responses.parse_completions(latest.withColumn("_text", F.when(F.col("ok"), F.col("completion"))), "_text")
    # each text goes to the one reader that its template asks for
    flat = flat.withColumns({"_as_json": F.when(F.col("_json"), F.col("content")), "_as_text": F.when(~F.col("_json"), F.col("content")),
                             "reasoning": F.when(~F.col("_json"), F.col("reasoning"))})
    flat = responses.json_predictions(flat, "_as_json", keep=("template_id", "id", "ok", "parse_ok", "_json", "reasoning", "_as_text"))
    flat = with_tagged_answer(flat, "reasoning", "_as_text", prefix="_t_")
    either = lambda json_value, tag_value: F.when(F.col("_json"), F.col(json_value)).otherwise(F.col(tag_value))
    read = F.when(F.col("_json"), F.col("parsed")).otherwise(F.col("_t_label").isNotNull())
    preds = flat.select("template_id", "id", either("prediction_up", "_t_prediction_up").alias("prediction_up"),
                        either("prediction_down", "_t_prediction_down").alias("prediction_down"),
                        (F.col("ok") & F.coalesce("parse_ok", F.lit(False)) & read).alias("_parsed"))
    labelled = (splits.select("id", "split_seed", norm_label("label").alias("label"))
                .filter(F.col("label").isin(*LABELS)))
    # Scores and counts both read these few columns, so each text is parsed once.
    joined = materialize(labelled.join(preds.hint(metrics.SHUFFLED), "id"))
    # binary_tasks groups by run and part: the template stands in the run, the split seed in the part.
    aligned = joined.select(F.col("template_id").cast("string").alias("run_id"),
                            F.col("split_seed").cast("string").alias("usage"), "id", "label", "prediction_up",
                            "prediction_down", F.lit(True).alias("matched"))
    au = metrics.auroc(metrics.binary_tasks(aligned))
    wide = au.groupBy(F.col("run_id").cast("bigint").alias("template_id"),
                      F.col("usage").cast("int").alias("split_seed")).agg(
        F.max(F.when(F.col("task") == "de", F.col("auroc"))).alias("de_auroc"),
        F.max(F.when(F.col("task") == "dir", F.col("auroc"))).alias("dir_auroc"))
    counts = joined.groupBy("template_id", "split_seed").agg(F.count("*").alias("rows"),
                                                            F.count_if("_parsed").alias("parsed"))
    return counts.join(wide, ["template_id", "split_seed"], "left").select(
        "template_id", "split_seed", "rows", "parsed", "de_auroc", "dir_auroc",
        ((F.col("de_auroc") + F.col("dir_auroc")) / 2).alias("score"))
