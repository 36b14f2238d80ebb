"""Prompt rendering, override resolution, prompt sizing and chat training records.

Templates come in three dialects:

* ``format`` -- ``{pert}``, ``{gene}``, ``{cell_desc}``, ``{model_id}`` and ``{examples}`` fields;
  doubled braces are literal braces. A body must name both ``{pert}`` and ``{gene}``.
* ``marker`` -- literal ``{{PERT}}``, ``{{GENE}}`` and ``{{FEWSHOT}}`` markers; single braces stay.
* ``fixed``  -- the body followed by the pair.

Rendering is literal string replacement in the JVM; the template table is small and reaches every
question as one scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.columns import LETTER_OF_LABEL, is_blank, norm_label
from effectlab.operators.pairs import train_rows

_OPEN, _CLOSE = "\u0000", "\u0001"

# Answer sentences of the three classes, shared by few-shot examples and chat records.
ANSWER_SENTENCES = {
    "up": "A) {gene} is up-regulated after knockdown of {pert}.",
    "down": "B) {gene} is down-regulated after knockdown of {pert}.",
    "none": "C) {gene} shows no significant change after knockdown of {pert}.",
}
FEWSHOT_HEADER = "Worked examples of knockdown effects:"
QUESTION_TEXT = ("Question: after knockdown of {pert}, what happens to {gene}?\n"
                 "A) up-regulation\nB) down-regulation\nC) no significant change\n"
                 "Reply with <answer>A</answer>, <answer>B</answer> or <answer>C</answer>.")
CHAT_SYSTEM = ("You predict how knocking down one gene changes the expression of another. "
               "Answer with one tag: <answer>A</answer> for up, <answer>B</answer> for down, "
               "<answer>C</answer> for no significant change.")
CHAT_USER = "Gene {pert} is knocked down. What happens to the expression of {gene}?"


def _fill(template: str, **cols: Column) -> Column:
    """Column expression for a text with ``{name}`` placeholders filled from columns."""
    pieces: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            pieces.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            pieces.append(F.lit(rest[:start]))
        pieces.append(cols[rest[start + 1:end]])
        rest = rest[end + 1:]
    return F.concat(*pieces)


def _render_format(body: Column, fields: dict[str, Column]) -> Column:
    """Fill the fields, then halve doubled braces; braces in filled values stay as they are."""
    text = body
    for i, name in enumerate(fields):
        text = F.replace(text, F.lit("{" + name + "}"), F.lit(f"{_OPEN}{i}{_CLOSE}"))
    text = F.replace(F.replace(text, F.lit("{{"), F.lit("{")), F.lit("}}"), F.lit("}"))
    for i, value in enumerate(fields.values()):
        text = F.replace(text, F.lit(f"{_OPEN}{i}{_CLOSE}"), F.coalesce(value, F.lit("")))
    return text


def _format_missing(body: Column) -> Column:
    """Name of the first required field a format body lacks, or null."""
    return F.when(~body.contains("{pert}"), "pert").when(~body.contains("{gene}"), "gene")


def render_expr(dialect: Column, body: Column, pert: Column, gene: Column, qid: Column,
                cell_desc: Column, examples: Column) -> Column:
    """The rendered prompt of one template for one question (null for a rejected format body)."""
    fmt = _render_format(body, {"pert": pert, "gene": gene, "cell_desc": cell_desc, "model_id": qid,
                                "examples": examples})
    marker = F.replace(F.replace(F.replace(body, F.lit("{{PERT}}"), pert), F.lit("{{GENE}}"), gene),
                       F.lit("{{FEWSHOT}}"), F.coalesce(examples, F.lit("")))
    fixed = F.concat(body, F.lit("\n\npert: "), pert, F.lit("\ngene: "), gene)
    return (F.when((dialect == "format") & _format_missing(body).isNull(), fmt)
            .when(dialect == "marker", marker).when(dialect == "fixed", fixed))


def rejected_templates(templates: DataFrame) -> DataFrame:
    """Format templates that lack a required field, with the field's name."""
    return (templates.filter(F.col("dialect") == "format")
            .select("template_id", _format_missing(F.col("body")).alias("missing_field"))
            .filter(F.col("missing_field").isNotNull()))


def _with_templates(questions: DataFrame, templates: DataFrame) -> DataFrame:
    packed = templates.agg(F.collect_list(F.struct("template_id", "dialect", "body"))).scalar()
    return questions.select(*questions.columns, F.explode(packed).alias("_tpl"))


def render_prompts(questions: DataFrame, templates: DataFrame, cell_desc: str = "") -> DataFrame:
    """One prompt per (question, accepted template); leftover marks unfilled '<<' or '{{' markers."""
    rows = _with_templates(questions, templates)
    t = F.col("_tpl")
    prompt = render_expr(t["dialect"], t["body"], F.col("pert"), F.col("gene"), F.col("id"),
                         F.lit(cell_desc), F.lit(""))
    out = rows.select("id", t["template_id"].alias("template_id"), prompt.alias("prompt"))
    return (out.filter(F.col("prompt").isNotNull())
            .withColumn("leftover", F.col("prompt").contains("<<") | F.col("prompt").contains("{{")))


def fewshot_blocks(fewshot: DataFrame) -> DataFrame:
    """Per seed: the examples block (examples in position order, one blank line apart) and its size."""
    sentence = F.coalesce(*[F.when(F.col("label") == lab, _fill(s, pert=F.col("pert"), gene=F.col("gene")))
                            for lab, s in ANSWER_SENTENCES.items()])
    example = F.concat(F.lit("Knockdown of "), F.col("pert"), F.lit(", target "), F.col("gene"),
                       F.lit(".\nAnswer: "), sentence)
    per = fewshot.select("seed", "position", example.alias("_ex"))
    return per.groupBy("seed").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "_ex"))), lambda x: x["_ex"]),
                     "\n\n").alias("block"),
        F.count("*").cast("int").alias("n_examples"))


def render_fewshot_prompts(questions: DataFrame, fewshot: DataFrame, seeds) -> DataFrame:
    """One prompt per (seed, question): the seed's examples block, then the question."""
    blocks = fewshot_blocks(fewshot)
    seed_rows = (questions.sparkSession.createDataFrame([(int(s),) for s in seeds], "seed int")
                 .join(blocks, "seed", "left")
                 .select("seed", F.coalesce("block", F.lit("")).alias("block"),
                         F.coalesce("n_examples", F.lit(0)).alias("n_examples")))
    packed = seed_rows.agg(F.collect_list(F.struct("seed", "block", "n_examples"))).scalar()
    grid = questions.select("id", "pert", "gene", F.explode(packed).alias("_b"))
    question = _fill(QUESTION_TEXT, pert=F.col("pert"), gene=F.col("gene"))
    prompt = F.concat(F.lit(FEWSHOT_HEADER + "\n\n"), F.col("_b.block"), F.lit("\n\n"), question)
    return grid.select(F.col("_b.seed").alias("seed"), "id", prompt.alias("prompt"),
                       F.col("_b.n_examples").alias("n_examples"))


def latest_prompt_overrides(overrides: DataFrame) -> DataFrame:
    """The current override per id: latest written_at, then largest override_id; prompt as stored."""
    best = F.max(F.struct("written_at", "override_id", "prompt"))
    agg = overrides.groupBy("id").agg(best.alias("_b"), F.count("*").alias("n_versions"))
    return agg.select("id", F.col("_b.prompt").alias("prompt"), F.col("_b.written_at").alias("written_at"),
                      F.col("_b.override_id").alias("override_id"), "n_versions")


def resolve_prompts(questions: DataFrame, overrides: DataFrame, templates: DataFrame, template_id: int = 1,
                    cell_desc: str = "") -> DataFrame:
    """The current override when it is not blank, else the rendered default template."""
    current = latest_prompt_overrides(overrides).select("id", F.col("prompt").alias("_ov"))
    tpl = templates.filter(F.col("template_id") == template_id)
    rendered = render_prompts(questions, tpl, cell_desc).select("id", F.col("prompt").alias("_tp"))
    joined = questions.select("id").join(current, "id", "left").join(rendered, "id", "left")
    use_override = ~is_blank("_ov")
    return joined.select("id", F.when(use_override, F.col("_ov")).otherwise(F.col("_tp")).alias("prompt"),
                         F.when(use_override, "override").otherwise("template").alias("source"))


CHARS_PER_TOKEN = 4


def prompt_tokens(prompt: str) -> Column:
    """Prompt size as floor(characters / 4), counting code points."""
    return F.floor(F.coalesce(F.length(prompt), F.lit(0)) / CHARS_PER_TOKEN).cast("bigint")


def prompt_token_audit(prompts: DataFrame, budget: int = 4096) -> DataFrame:
    """Prompt sizes against a budget."""
    return prompts.select("id", prompt_tokens("prompt").alias("prompt_tokens")).withColumn("over_budget", F.col("prompt_tokens") > budget)


def prompt_token_report(audit: DataFrame) -> DataFrame:
    """One row: the largest prompt and the number of prompts over budget."""
    return audit.agg(F.max("prompt_tokens").alias("max_prompt_tokens"),
                     F.count_if("over_budget").alias("over_budget"), F.count("*").alias("prompts"))


def build_chat_records(gene_pairs: DataFrame) -> DataFrame:
    """System, user and assistant messages per training row; the assistant answers with a tag.

    Rows equal as stored count once; other spellings of a label are rows of their own.
    """
    rows = (train_rows(gene_pairs).select("id", "pert", "gene", "label").distinct()
            .withColumn("label", norm_label("label")))
    letter = F.coalesce(*[F.when(F.col("label") == lab, F.lit(le)) for lab, le in LETTER_OF_LABEL.items()],
                        F.lit("C"))
    key = F.when(F.col("label").isin("up", "down"), F.col("label")).otherwise(F.lit("none"))
    sentence = F.coalesce(*[F.when(key == lab, _fill(s, pert=F.col("pert"), gene=F.col("gene")))
                            for lab, s in ANSWER_SENTENCES.items()])
    assistant = F.concat(F.lit("<answer>"), letter, F.lit("</answer>\n"), sentence)

    def msg(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    messages = F.array(msg("system", F.lit(CHAT_SYSTEM)),
                       msg("user", _fill(CHAT_USER, pert=F.col("pert"), gene=F.col("gene"))),
                       msg("assistant", assistant))
    return rows.select("id", "label", letter.alias("letter"), messages.alias("messages"))
