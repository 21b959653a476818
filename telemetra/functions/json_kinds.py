"""JSON kinds of values, from Spark's VARIANT parser (strict, built in)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def single_object(payload: Column) -> Column:
    """The line's JSON object when the line is exactly one JSON object
    (surrounding white space allowed), else NULL.

    The line must start as an object does, and parse both as the only element of
    an array and as the only field of an object. Text after the line's own object
    could close one of them, but not both, and a second value fits at most one."""
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"line":'), payload, F.lit("}")))
    opens = F.ltrim(payload, F.lit(" \t\r\n")).startswith("{")
    return F.when(opens & named.isNotNull(), F.variant_get(listed, "$[0]", "variant"))


def field_kind(obj: Column, field: str) -> Column:
    """JSON kind of a top-level field: BIGINT, STRING, VOID (JSON null), ...;
    NULL when the field is absent."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{field}", "variant"))


def dated(obj: Column, field: str) -> Column:
    """False for a text field without a full date, to which Spark would add today's."""
    text = F.variant_get(obj, f"$.{field}", "string")
    return F.coalesce((field_kind(obj, field) != F.lit("STRING")) | text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.lit(True))
