"""Reading an answer out of model text: answer tags and free-text cues.

Both are plain regular-expression expressions, evaluated by the JVM over whole columns.
Flags: ``i`` ignores case, ``m`` makes ``^`` and ``$`` match at line ends, ``d`` makes ``\\n`` the
only line end (as in Python), ``U`` gives ``\\b`` and ``\\s`` their Unicode meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.columns import col_, is_blank, strip_ws

# Answer tag: the tag name is case-sensitive, the letter is not.
TAG_PATTERN = r"<answer>\s*([ABCabc])\s*</answer>"

_FLAGS = "(?imdU)"


def _cues(letter: str, *phrases: str) -> str:
    """What states a class: its option letter (``A)``, ``Answer: A`` or alone on a line) or one of the phrases."""
    forms = [rf"\b{letter}\)", rf"Answer:\s*{letter}\b", f"^{letter}$", *phrases]
    return f"{_FLAGS}(?:{'|'.join(forms)})"


_UP_RE = _cues("A", "up-?regulat", "increase")
_DOWN_RE = _cues("B", "down-?regulat", "decrease")
_NONE_RE = _cues("C", "no significant", "does not (?:significantly|impact)",
                 "not .*(?:result in differential|significantly affect)", r"^No[.\s]*$")

# The answer portion: text after the last "Answer:" marker (optionally "Final Answer:").
_AFTER_LAST_MARKER = r"(?isdU)^.*(?:Final\s+)?Answer\s*:(.*)$"
_HAS_MARKER = r"(?isdU)Answer\s*:"


def first_tag_letter(text) -> Column:
    """Upper-case letter of the first answer tag, or null."""
    return F.upper(F.nullif(F.regexp_extract(F.coalesce(col_(text), F.lit("")), TAG_PATTERN, 1), F.lit("")))


def answer_portion(text) -> Column:
    """The part of a response that states the answer.

    The stripped text after the last answer marker when there is one, else the last non-blank line.
    """
    t = col_(text)
    after_marker = strip_ws(F.regexp_extract(t, _AFTER_LAST_MARKER, 1))
    lines = F.filter(F.split(t, "\n"), lambda line: strip_ws(line) != "")
    last_line = strip_ws(F.try_element_at(lines, F.lit(-1)))
    return F.when(t.rlike(_HAS_MARKER), after_marker).otherwise(F.coalesce(last_line, t))


def _single_class(up: Column, down: Column, none: Column) -> Column:
    """The class when exactly one of the three cue flags is set, else null."""
    one = (up.cast("int") + down.cast("int") + none.cast("int")) == 1
    return F.when(one & up, "up").when(one & down, "down").when(one & none, "none")


def with_text_label(df: DataFrame, text_col: str, out: str = "label") -> DataFrame:
    """Add ``out``: up, down or none from answer cues; null when no class or several classes match.

    The answer portion is tried first and the whole text second; null or blank text is null. Each
    regular expression runs once per row: the portion and the six cue flags are separate columns, so
    the label's branches only combine booleans.
    """
    t = F.col(text_col)
    staged = (df.withColumn("_ap", answer_portion(t)).withColumn("_blank", is_blank(t))
              .withColumn("_cues", F.struct(
                  F.col("_ap").rlike(_UP_RE).alias("au"), F.col("_ap").rlike(_DOWN_RE).alias("ad"),
                  F.col("_ap").rlike(_NONE_RE).alias("an"), t.rlike(_UP_RE).alias("wu"),
                  t.rlike(_DOWN_RE).alias("wd"), t.rlike(_NONE_RE).alias("wn"))))
    c = F.col("_cues")
    label = F.when(F.col("_blank"), F.lit(None).cast("string")).otherwise(
        F.coalesce(_single_class(c["au"], c["ad"], c["an"]), _single_class(c["wu"], c["wd"], c["wn"])))
    return staged.withColumn(out, label).drop("_ap", "_blank", "_cues")


def with_tagged_answer(df: DataFrame, reasoning_col: str | None, content_col: str, text_col: str | None = None,
                       prefix: str = "") -> DataFrame:
    """Add letter, label, source, prediction_up and prediction_down from the first answer tag.

    The tag is searched in the reasoning, a newline, then the content (nulls as empty); without a tag
    the label comes from the cues of ``text_col`` (default: the content). Unlabelled rows get the
    fallback pair. ``prefix`` is put before every added column name.
    """
    from effectlab.functions.columns import label_probs, letter_label

    content = F.coalesce(F.col(content_col), F.lit(""))
    searched = (content if reasoning_col is None
                else F.concat(F.coalesce(F.col(reasoning_col), F.lit("")), F.lit("\n"), content))
    staged = df.withColumn(prefix + "letter", first_tag_letter(searched))
    letter = F.col(prefix + "letter")
    staged = staged.withColumn("_untagged_text", F.when(letter.isNull(), F.col(text_col or content_col)))
    staged = with_text_label(staged, "_untagged_text", "_text_label").drop("_untagged_text")
    staged = staged.withColumn(prefix + "label", F.when(letter.isNotNull(), letter_label(letter))
                               .otherwise(F.col("_text_label"))).drop("_text_label")
    up, down = label_probs(F.col(prefix + "label"))
    return (staged.withColumn(prefix + "source", F.when(letter.isNotNull(), "tag").otherwise("text"))
            .withColumn(prefix + "prediction_up", up).withColumn(prefix + "prediction_down", down))
