"""JSON readings as they land: files of JSON lines, or a column of JSON text.

Both paths use Spark's JSON reader with the declared bronze schema (never
schema inference), so they parse alike:

* each non-empty line is one row; blank lines give none;
* a line that is not a JSON object gives a row of NULLs;
* fields match schema names exactly; other fields are ignored;
* an absent, null or mistyped value is NULL and the rest of the line is kept
  (integer fields take only JSON integers, so "23" and 21.5 are NULL);
* a numeric timestamp is epoch seconds, a text one ISO-8601 with a full date, converted to UTC.

Spark's reader on its own would keep a number's text in a text field and
ignore content after a complete object; the strict mode (the default) also
checks each line with Spark's VARIANT parser, so such a text value is NULL and
such a line gives a row of NULLs. Files are read as text and go through the
same column parser, so both paths give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.schemas import BRONZE_SCHEMA


class EmptyLanding(FileNotFoundError):
    """A landing folder held no files, which would otherwise read as 0 rows."""


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = BRONZE_SCHEMA,
                    recursive: bool = True, strict: bool = True) -> DataFrame:
    """Read JSON-lines files under path (every nested folder when recursive)."""
    from telemetra.sources.fs import HadoopFS

    count, _ = HadoopFS(spark, path).tree_size(path)
    if count == 0:
        raise EmptyLanding(f"no landing files under {path}")
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return parse_json_column(reader.text(path), "value", schema, strict=strict)


def is_blank(payload: Column) -> Column:
    """True for an empty or all-white-space line."""
    return F.trim(payload, F.lit(" \t\r\n\f")) == F.lit("")


def parse_json_column(df: DataFrame, payload: str = "payload",
                      schema: T.StructType = BRONZE_SCHEMA, keep: list[str] | None = None,
                      strict: bool = True) -> DataFrame:
    """Parse a column of JSON text into the schema's columns, one row per
    non-blank line, by the rules in this module's docstring."""
    from telemetra.functions.json_kinds import dated, field_kind, single_object

    keep = keep or []
    parsed = F.from_json(F.col(payload), schema, {"mode": "PERMISSIVE"})
    rows = df.where(F.col(payload).isNotNull() & ~is_blank(F.col(payload)))
    if not strict:
        return rows.select(*keep, parsed.alias("__r")).select(
            *keep, *[F.col("__r").getField(f.name).alias(f.name) for f in schema.fields])
    obj = single_object(F.col(payload))
    staged = rows.select(*keep, parsed.alias("__r"), obj.alias("__o"))
    cols = []
    for f in schema.fields:
        value = F.col("__r").getField(f.name)
        if isinstance(f.dataType, T.StringType):
            value = F.when(field_kind(F.col("__o"), f.name) == F.lit("STRING"), value)
        if isinstance(f.dataType, T.TimestampType):
            value = F.when(dated(F.col("__o"), f.name), value)
        cols.append(F.when(F.col("__o").isNotNull(), value).alias(f.name))
    return staged.select(*keep, *cols)


def day_of(landing_path: Column) -> Column:
    """The day folder ('day03') of a landing path such as 'landing/day03/x.json'."""
    return F.regexp_extract(landing_path, r"(?:^|/)(day\d+)/", 1)


def lines_of_day(lines: DataFrame, day: str, path_col: str = "landing_path") -> DataFrame:
    """Lines of one day folder; the prefix test is pushed to the Parquet scan."""
    return lines.where(F.col(path_col).startswith(f"landing/{day}/"))
