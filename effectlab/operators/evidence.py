"""Evidence lookups for agents: matching training rows, gene annotations, interaction partners,
answers to a table of tool requests, and prompts that carry such evidence.

Every lookup is an equi-join on trimmed, upper-cased keys; probes without a match keep one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import norm_key, norm_label
from effectlab.operators.agents import argument, call_arguments
from effectlab.operators.pairs import summarize_by_gene, summarize_by_pert, test_questions, train_rows
from effectlab.operators.prompts import CHARS_PER_TOKEN, prompt_tokens, render_prompts
from effectlab.session import materialize

MAX_TERMS = 8
MAX_PATHWAYS = 5
NO_MATCH = "No match found."


def _nonempty_key(c) -> F.Column:
    k = norm_key(c)
    return F.when(k != "", k)


def lookup_examples(gene_pairs: DataFrame) -> DataFrame:
    """Training rows sharing each test question's pert, gene or both (match_kind), or one 'none' row."""
    probes = test_questions(gene_pairs).select(
        F.col("id").alias("probe_id"), _nonempty_key("pert").alias("_pp"), _nonempty_key("gene").alias("_pg"))
    ex = (train_rows(gene_pairs).select("id", "pert", "gene", norm_label("label").alias("label")).distinct()
          .select(F.col("id").alias("example_id"), F.col("pert").alias("example_pert"),
                  F.col("gene").alias("example_gene"), F.col("label").alias("example_label"),
                  _nonempty_key("pert").alias("_ep"), _nonempty_key("gene").alias("_eg")))
    cols = ["probe_id", "match_kind", "example_id", "example_pert", "example_gene", "example_label"]
    by_pert = (probes.join(ex, probes["_pp"] == ex["_ep"])
               .withColumn("match_kind", F.when(F.col("_pg").eqNullSafe(F.col("_eg")) & F.col("_pg").isNotNull(),
                                                "both").otherwise("pert")).select(*cols))
    by_gene = (probes.join(ex, probes["_pg"] == ex["_eg"])
               .filter(~F.coalesce(F.col("_pp") == F.col("_ep"), F.lit(False)))
               .withColumn("match_kind", F.lit("gene")).select(*cols))
    matched = by_pert.unionByName(by_gene)
    # a probe without match is one whose pert and gene training knows nothing about, so the pairs aren't needed again
    known = lambda c: ex.select(c).filter(F.col(c).isNotNull()).distinct()
    none = (probes.join(known("_ep"), F.col("_pp") == F.col("_ep"), "left_anti").join(known("_eg"), F.col("_pg") == F.col("_eg"), "left_anti")
            .select("probe_id", F.lit("none").alias("match_kind"),
                    *[F.lit(None).cast("string").alias(c) for c in cols[2:]]))
    return matched.unionByName(none)


def _asked(df: DataFrame, key_col: str, keys: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose normalised ``key_col`` is one of ``keys._key`` (all rows without keys)."""
    if keys is None:
        return df
    return df.join(keys, norm_key(df[key_col]) == keys["_key"], "left_semi")


def first_annotations(annotations: DataFrame, order_col: str | None = None) -> DataFrame:
    """The first annotation entry per symbol (trimmed, upper-cased), in ``order_col`` order."""
    order = F.col(order_col) if order_col else F.monotonically_increasing_id()
    rows = annotations.withColumn("_o", order).withColumn("_sym", norm_key("symbol"))
    first = rows.groupBy("_sym").agg(F.min_by(F.struct("name", "summary", "go_bp", "kegg"), "_o").alias("_a"))
    terms = F.filter(F.transform(F.coalesce(F.col("_a.go_bp"), F.array()), lambda t: t["term"]), lambda t: t.isNotNull())
    kegg = F.coalesce(F.col("_a.kegg"), F.array())
    pathways = F.transform(F.slice(kegg, 1, MAX_PATHWAYS), lambda p: F.coalesce(p["name"], p["id"], F.lit("?")))
    return first.select(F.col("_sym").alias("gene"), F.col("_a.name").alias("name"),
                        F.col("_a.summary").alias("summary"),
                        F.slice(F.array_sort(F.array_distinct(terms)), 1, MAX_TERMS).alias("terms"),
                        pathways.alias("pathways"))


def annotate_entities(gene_pairs: DataFrame, annotations: DataFrame, order_col: str | None = None) -> DataFrame:
    """Each distinct gene with its annotation: name, summary, first 8 terms, first 5 pathways."""
    genes = gene_pairs.select(norm_key("gene").alias("gene")).distinct()
    if order_col is None:
        # stored order is numbered before the cut below, since a join may reorder rows
        order_col = "_stored_order"
        annotations = annotations.withColumn(order_col, F.monotonically_increasing_id())
    # only symbols of the pairs' genes are grouped, however large the annotation table is
    needed = _asked(annotations, "symbol", genes.select(F.col("gene").alias("_key")))
    ann = first_annotations(needed, order_col).withColumn("_found", F.lit(True))
    joined = genes.join(ann, "gene", "left")
    empty = F.array().cast("array<string>")
    return joined.select("gene", F.coalesce("_found", F.lit(False)).alias("found"), "name", "summary",
                         F.coalesce("terms", empty).alias("terms"), F.coalesce("pathways", empty).alias("pathways"))


def ranked_partners(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` partners per symbol by score (null as 0), then partner; repeated edges once."""
    k = max(1, min(50, int(k)))
    edges = (interactions.select(norm_key("symbol").alias("gene"), "partner", "partner_id",
                                 F.coalesce("score", F.lit(0.0)).alias("score"))
             .groupBy("gene", "partner").agg(F.max("score").alias("score"), F.min("partner_id").alias("partner_id")))
    w = Window.partitionBy("gene").orderBy(F.col("score").desc(), F.col("partner").asc())
    top = edges.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("gene", "rank", F.coalesce("partner", "partner_id", F.lit("?")).alias("partner"), "score")


def top_partners(gene_pairs: DataFrame, interactions: DataFrame, k: int = 10) -> DataFrame:
    """Best-scored partners of every gene of the pairs; a gene without edges keeps one empty row."""
    genes = gene_pairs.select(norm_key("gene").alias("gene")).distinct()
    # edges of other symbols are dropped before they are grouped and ranked
    needed = _asked(interactions, "symbol", genes.select(F.col("gene").alias("_key")))
    return genes.join(ranked_partners(needed, k), "gene", "left").select(
        "gene", F.col("rank").cast("int").alias("rank"), "partner", "score")


# ---- tool requests --------------------------------------------------------------------------------

DEFAULT_PARTNERS, MOST_PARTNERS = 10, 50


def lookup_pert_lines(gene_pairs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """(key, evidence): the observed effects of a perturbed gene. With ``keys`` (``_key``) only those symbols are worked on."""
    return summarize_by_pert(_asked(gene_pairs, "pert", keys)).select(
        F.col("pert").alias("key"),
        F.format_string("Perturbation %s: %d up, %d down, %d none. Up: %s. Down: %s. None: %s.",
                        "pert", "n_up", "n_down", "n_none", F.array_join("up_genes", ", "),
                        F.array_join("down_genes", ", "), F.array_join("none_genes", ", ")).alias("evidence"))


def lookup_gene_lines(gene_pairs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """(key, evidence): every training observation of a target gene."""
    return summarize_by_gene(_asked(gene_pairs, "gene", keys)).select(
        F.col("gene").alias("key"),
        F.concat(F.lit("Gene "), F.col("gene"), F.lit(": "), F.col("n_rows").cast("string"), F.lit(" training rows. "),
                 F.array_join(F.transform("effects", lambda e: F.concat(e["pert"], F.lit(" "), e["label"])), "; "),
                 F.lit(".")).alias("evidence"))


def gene_info_lines(annotations: DataFrame, keys: DataFrame | None = None, order_col: str | None = None) -> DataFrame:
    """(key, evidence): name, summary, processes and pathways of a gene."""
    if order_col is None:
        # stored order is numbered before the cut, since a join may reorder rows
        order_col = "_stored_order"
        annotations = annotations.withColumn(order_col, F.monotonically_increasing_id())
    return first_annotations(_asked(annotations, "symbol", keys), order_col).select(
        F.col("gene").alias("key"),
        F.concat_ws(" ", F.concat(F.col("gene"), F.lit(":")), F.coalesce("name", F.lit("")),
                    F.concat(F.lit("Summary: "), F.coalesce("summary", F.lit("none")), F.lit(".")),
                    F.concat(F.lit("Processes: "), F.array_join("terms", ", "), F.lit(".")),
                    F.concat(F.lit("Pathways: "), F.array_join("pathways", ", "), F.lit("."))).alias("evidence"))


def _partner_lists(interactions: DataFrame, keys: DataFrame | None) -> DataFrame:
    """(key, partners): up to fifty best partners with their scores, as text."""
    lists = ranked_partners(_asked(interactions, "symbol", keys), MOST_PARTNERS).groupBy("gene").agg(
        F.array_sort(F.collect_list(F.struct("rank", "partner", "score"))).alias("_p"))
    return lists.select(F.col("gene").alias("key"), F.transform(
        "_p", lambda p: F.format_string("%s (%.2f)", p["partner"], p["score"])).alias("partners"))


def _pair_key(pert, gene) -> F.Column:
    """The key of a training-row lookup by pert, gene or both; null without either."""
    named = F.concat_ws(", ", F.concat(F.lit("pert="), pert), F.concat(F.lit("gene="), gene))
    return F.nullif(named, F.lit(""))


def _example_lines(gene_pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, evidence): the training rows of a pert, a gene, or one pair of them; a bare symbol stands for either."""
    train = train_rows(gene_pairs).select("id", "pert", "gene", norm_label("label").alias("label")).distinct()
    pert, gene = norm_key("pert"), norm_key("gene")
    nothing = F.lit(None).cast("string")
    found_by = F.array(pert, gene, _pair_key(pert, nothing), _pair_key(nothing, gene), _pair_key(pert, gene))
    rows = train.select(F.explode(F.array_distinct(found_by)).alias("key"), "id", "label")
    rows = rows.join(keys, rows["key"] == keys["_key"], "left_semi").distinct()
    return rows.groupBy("key").agg(F.array_sort(F.collect_list(
        F.concat(F.col("id"), F.lit(": "), F.coalesce("label", F.lit("?"))))).alias("_e")).select(
        "key", F.concat(F.lit("Training rows: "), F.array_join("_e", "; "), F.lit(".")).alias("evidence"))


LOOKUP_TOOLS = ("lookup_pert", "lookup_gene", "gene_info", "protein_interactions", "train_data_lookup")


def answer_tool_requests(requests: DataFrame, gene_pairs: DataFrame, annotations: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every request with its evidence text: adds query, matched and evidence to (tool, pert, gene, max_partners, ...).

    Symbols compare trimmed and upper-cased. ``train_data_lookup`` takes a pert, a gene or both, and both must match
    if both are given; lookup_pert reads ``pert`` and the other tools ``gene``. ``symbol``, if there is such a column,
    is used where the named argument is missing. An unknown tool, no symbol, or a symbol without entry gets the no-match
    message. Each lookup is worked out once, however often it is asked for, and tables are cut to the asked symbols first.
    """
    pert, gene = _nonempty_key("pert"), _nonempty_key("gene")
    symbol = _nonempty_key("symbol") if "symbol" in requests.columns else F.lit(None).cast("string")
    named = (F.when(F.col("tool") == "train_data_lookup", _pair_key(pert, gene)).when(F.col("tool") == "lookup_pert", pert)
             .when(F.col("tool").isin(*LOOKUP_TOOLS), gene))
    reqs = requests.withColumn("query", F.coalesce(named, F.when(F.col("tool").isin(*LOOKUP_TOOLS), symbol)))
    lookups = materialize(reqs.select("tool", "query").filter("query is not null").distinct())
    keys = {tool: lookups.filter(F.col("tool") == tool).select(F.col("query").alias("_key")) for tool in LOOKUP_TOOLS}
    texts = {"lookup_pert": lookup_pert_lines(gene_pairs, keys["lookup_pert"]),
             "lookup_gene": lookup_gene_lines(gene_pairs, keys["lookup_gene"]),
             "gene_info": gene_info_lines(annotations, keys["gene_info"], "_stored_order" if "_stored_order" in annotations.columns else None),
             "train_data_lookup": _example_lines(gene_pairs, keys["train_data_lookup"])}
    found = _partner_lists(interactions, keys["protein_interactions"]).select(
        F.lit("protein_interactions").alias("tool"), F.col("key").alias("query"), F.lit(None).cast("string").alias("evidence"), "partners")
    for tool, lines in texts.items():
        found = found.unionByName(lines.select(F.lit(tool).alias("tool"), F.col("key").alias("query"), "evidence"), allowMissingColumns=True)
    most = F.least(F.greatest(F.coalesce("max_partners", F.lit(DEFAULT_PARTNERS)), F.lit(1)), F.lit(MOST_PARTNERS))
    partners = F.concat(F.lit("Partners of "), F.col("query"), F.lit(": "), F.array_join(F.slice("partners", F.lit(1), most), ", "), F.lit("."))
    text = F.coalesce("evidence", partners)
    return reqs.join(found, ["tool", "query"], "left").select(
        *requests.columns, "query", text.isNotNull().alias("matched"), F.coalesce(text, F.lit(NO_MATCH)).alias("evidence"))


def resolve_tool_calls(requests: DataFrame, gene_pairs: DataFrame, annotations: DataFrame,
                       interactions: DataFrame) -> DataFrame:
    """Evidence text for each lookup call of an agent run (trace_id, step, tool_name, tool_args).

    Arguments are read by name: ``pert``, ``gene`` or ``gene_symbol``, ``max_partners``, and ``query`` or whatever comes
    first for a symbol of either kind. Calls of other tools are not answered here.
    Columns: trace_id, step, tool_name, query, matched, evidence.
    """
    args = call_arguments(F.col("tool_args"))
    calls = requests.filter(F.col("tool_name").isin(*LOOKUP_TOOLS)).select(
        "trace_id", "step", F.col("tool_name").alias("tool"), args.alias("_args"))
    calls = calls.select("trace_id", "step", "tool", argument("_args", "pert").alias("pert"), argument("_args", "gene", "gene_symbol").alias("gene"),
                         argument("_args", "max_partners").try_cast("int").alias("max_partners"),
                         F.coalesce(argument("_args", "query"), F.get("_args", F.lit(0))["value"]).alias("symbol"))
    answered = answer_tool_requests(calls, gene_pairs, annotations, interactions)
    return answered.select("trace_id", "step", F.col("tool").alias("tool_name"), "query", "matched", "evidence")


# ---- prompts with evidence ------------------------------------------------------------------------

def evidence_prompts(gene_pairs: DataFrame, annotations: DataFrame, interactions: DataFrame, templates: DataFrame,
                     template_id: int = 1, budget: int = 4096, k: int = DEFAULT_PARTNERS) -> DataFrame:
    """One prompt per test question: what is known about its pert, its gene and the gene's partners, then the question.

    Lines stand in that order, partners by rank, and the last ones are dropped until the prompt fits ``budget`` tokens.
    A line that can't fit even alone travels as its length only, so a gene with very many training rows stays cheap.
    Columns: id, prompt, prompt_tokens, lines (kept), dropped.
    """
    questions = test_questions(gene_pairs)
    most = budget * CHARS_PER_TOKEN + CHARS_PER_TOKEN - 1
    line = lambda c: F.when(F.col(c).isNotNull(), F.struct((F.length(c) + 1).cast("bigint").alias("size"), F.when(F.length(c) <= most, F.col(c)).alias("text")))
    asked = questions.select(F.explode(F.array(norm_key("pert"), norm_key("gene"))).alias("_key")).distinct()
    info = gene_info_lines(annotations, asked, "_stored_order" if "_stored_order" in annotations.columns else None).select("key", line("evidence").alias("line"))
    partners = top_partners(questions, interactions, k).filter("partner is not null").select("gene", "rank", norm_key("partner").alias("key"))
    effects = lookup_gene_lines(gene_pairs, partners.select(F.col("key").alias("_key")).distinct()).select("key", line("evidence").alias("line"))
    known = partners.join(effects, "key").groupBy("gene").agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_known"))
    rendered = render_prompts(questions, templates.filter(F.col("template_id") == template_id)).select("id", F.col("prompt").alias("_question"))
    rows = (questions.select("id", norm_key("pert").alias("_pert"), norm_key("gene").alias("_gene")).join(rendered, "id", "left")
            .join(info.select(F.col("key").alias("_pert"), F.col("line").alias("_pert_line")), "_pert", "left")
            .join(info.select(F.col("key").alias("_gene"), F.col("line").alias("_gene_line")), "_gene", "left")
            .join(known.withColumnRenamed("gene", "_gene"), "_gene", "left"))
    of_partners = F.coalesce(F.transform("_known", lambda x: x["line"]), F.array())
    rows = rows.withColumn("_lines", F.concat(F.array_compact(F.array("_pert_line", "_gene_line")), of_partners))
    # a prefix of the lines is kept: those whose running length leaves room for the question
    room = F.lit(most) - F.length(F.coalesce("_question", F.lit("")))
    start = F.struct(F.lit(0).cast("bigint").alias("size"), F.lit(0).alias("kept"))
    step = lambda a, x: F.struct((a["size"] + x["size"]).alias("size"), F.when(a["size"] + x["size"] <= room, a["kept"] + 1).otherwise(a["kept"]).alias("kept"))
    rows = rows.withColumn("_n", F.aggregate("_lines", start, step)["kept"])
    text = F.concat(F.array_join(F.transform(F.slice("_lines", F.lit(1), F.col("_n")), lambda x: F.concat(x["text"], F.lit("\n"))), ""),
                    F.coalesce("_question", F.lit("")))
    rows = rows.select("id", text.alias("prompt"), F.col("_n").cast("bigint").alias("lines"), (F.size("_lines") - F.col("_n")).cast("bigint").alias("dropped"))
    return rows.select("id", "prompt", prompt_tokens("prompt").alias("prompt_tokens"), "lines", "dropped")
