"""Key, label, count and hash expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three answer classes of the benchmark and the letters used for them in prompts.
LABELS = ("up", "down", "none")
LETTER_OF_LABEL = {"up": "A", "down": "B", "none": "C"}
LABEL_OF_LETTER = {"A": "up", "B": "down", "C": "none"}

# Fallback probability pair for an answer that cannot be read: one third, rounded to 3 places.
UNLABELLED_PAIR = (0.333, 0.333)

# Whitespace to strip: Unicode white space plus the separator controls that Python also strips.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (newlines and tabs included)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def norm_key(c) -> Column:
    """Entity symbols compare trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def norm_label(c) -> Column:
    """Labels compare trimmed and lower-cased; null stays null."""
    return F.lower(strip_ws(c))


def is_valid_label(c) -> Column:
    return col_(c).isin(*LABELS)


def is_blank(c) -> Column:
    """True for null or white-space-only text."""
    return col_(c).isNull() | (strip_ws(c) == "")


def label_probs(label) -> tuple[Column, Column]:
    """(prediction_up, prediction_down) of a decided label; unlabelled gives the fallback pair."""
    lab = col_(label)
    up = (F.when(lab == "up", F.lit(1.0)).when(lab.isin("down", "none"), F.lit(0.0))
          .otherwise(F.lit(UNLABELLED_PAIR[0])))
    down = (F.when(lab == "down", F.lit(1.0)).when(lab.isin("up", "none"), F.lit(0.0))
            .otherwise(F.lit(UNLABELLED_PAIR[1])))
    return up, down


def letter_label(letter) -> Column:
    """A, B, C to up, down, none; anything else to null."""
    le = col_(letter)
    return F.when(le == "A", "up").when(le == "B", "down").when(le == "C", "none")


def parse_count(c) -> Column:
    """A count written as text: an optional sign and digits after trimming, else 0; null is 0.

    A count beyond BIGINT becomes the nearest BIGINT, so it is still over any limit.
    """
    text = strip_ws(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.coalesce(
        F.when(text.rlike(r"^[+-]?[0-9]+$"), F.coalesce(
            text.try_cast("bigint"), F.when(text.startswith("-"), F.lit(-(1 << 63))).otherwise(F.lit((1 << 63) - 1)))),
        F.lit(0).cast("bigint"),
    )


def seeded_hash(seed, *cols) -> Column:
    """A reproducible 60-bit hash of a seed and row values.

    The first 15 hex digits of ``md5(seed ':' v1 ':' v2 ...)`` read as a non-negative BIGINT. It
    depends only on the seed and the values, never on partitioning or row order.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    parts = [seed_col.cast("string")] + [col_(c).cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("bigint")
