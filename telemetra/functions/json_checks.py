"""Checks of landing JSON lines, built on Spark's VARIANT parser.

``try_parse_json`` reads a line strictly (NULL when it is not valid JSON) and
``schema_of_variant`` names the JSON kind of each value, which tells a string
"23" from a number 23, so every check stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra.functions.json_kinds import INTEGER_KINDS as _INTEGER_KINDS
from telemetra.functions.json_kinds import field_kind, single_object
from telemetra.schemas import BRONZE_SCHEMA
from telemetra.sources.landing import is_blank

# Reasons a landing line is refused, in the order they are tested.
REASONS = ["empty", "not_json", "bad_type", "no_device_id", "no_timestamp"]


def field_kinds(obj: Column) -> Column:
    """JSON kinds of the declared fields of a line's object, as a struct."""
    return F.struct(*[field_kind(obj, f.name).alias(f.name) for f in BRONZE_SCHEMA.fields])


def field_present(kinds: Column, field: str) -> Column:
    """The field is there and not JSON null."""
    k = kinds.getField(field)
    return k.isNotNull() & (k != F.lit("VOID"))


def bad_field(kinds: Column, field: str, parsed_value: Column) -> Column:
    """A non-null value of the wrong kind for the declared field.

    Integer fields need a JSON integer, text fields a string, and the
    timestamp an integer or ISO-8601 text (text Spark's reader can read)."""
    kind = kinds.getField(field)
    dtype = BRONZE_SCHEMA[field].dataType.typeName()
    if dtype == "long":
        ok = kind.isin(_INTEGER_KINDS)
    elif dtype == "string":
        ok = kind == F.lit("STRING")
    else:
        ok = kind.isin(_INTEGER_KINDS) | ((kind == F.lit("STRING")) & parsed_value.isNotNull())
    return field_present(kinds, field) & ~ok


def refusal_reason(payload: Column, obj: Column, kinds: Column, parsed: Column) -> Column:
    """The first reason a line is refused, or NULL for a good line.

    obj, kinds and parsed should be columns computed once per line: its single
    object, the kinds of its fields, and the line read with the bronze schema."""
    any_bad = F.lit(False)
    for f in BRONZE_SCHEMA.fields:
        any_bad = any_bad | F.coalesce(bad_field(kinds, f.name, parsed.getField(f.name)), F.lit(False))
    return (
        F.when(payload.isNull() | is_blank(payload), F.lit("empty"))
        .when(obj.isNull(), F.lit("not_json"))
        .when(any_bad, F.lit("bad_type"))
        .when(~field_present(kinds, "device_id"), F.lit("no_device_id"))
        .when(~field_present(kinds, "timestamp"), F.lit("no_timestamp"))
    )
