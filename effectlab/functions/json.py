"""JSON helpers on Spark's VARIANT type: object tests and typed reads with no exceptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_variant(text: Column) -> Column:
    """Parsed JSON, or null when the text is not valid JSON."""
    return F.try_parse_json(text)


def parse_whole_object(text: Column) -> Column:
    """Parsed JSON object when the whole text is exactly one object, else null.

    ``try_parse_json`` stops after the first value, so the text is wrapped in brackets and must
    yield a one-element array holding an object.
    """
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    ok = F.coalesce(F.schema_of_variant(arr).startswith("ARRAY<OBJECT"), F.lit(False))
    first = F.try_variant_get(arr, "$[0]", "variant")
    second = F.try_variant_get(arr, "$[1]", "variant")
    return F.when(ok & second.isNull(), first)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A field of a parsed object as VARIANT (SQL null when absent, variant null for JSON null)."""
    return F.try_variant_get(v, f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


def is_number(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).rlike(_NUMERIC_TYPES), F.lit(False))


def as_double(x: Column) -> Column:
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def as_text(x: Column) -> Column:
    """A JSON value as text: strings as they are, other values as JSON, JSON null as null."""
    return (F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string"))
            .when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))
            .otherwise(F.to_json(x)))
