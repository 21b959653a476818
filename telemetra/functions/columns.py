"""Column expressions used across jobs. All are built-in Spark functions, so
they run inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.schemas import DEFAULT_SPAN


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


WHITE_SPACE = " \t\n\x0b\f\r"


def country_code(col: str | Column = "cca3") -> Column:
    """cca3 trimmed and upper-cased; empty or NULL gives NULL."""
    v = F.upper(F.trim(_c(col), F.lit(WHITE_SPACE)))
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def device_kind(col: str | Column = "device_type") -> Column:
    """device_type trimmed, lower-cased, with '_' read as '-'; empty gives NULL."""
    v = F.translate(F.lower(F.trim(_c(col), F.lit(WHITE_SPACE))), "_", "-")
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def recode(col: str | Column, mapping: dict, otherwise: Column | None = None) -> Column:
    """CASE on exact equality; values not in the mapping (and NULL) become
    `otherwise`, NULL by default."""
    c = _c(col)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == F.lit(src), F.lit(dst)) if expr is None
                else expr.when(c == F.lit(src), F.lit(dst)))
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr


def update_value(col: str, where: Column, value: Column) -> Column:
    """SQL UPDATE semantics for one column: the new value where the condition
    is true; where it is false or NULL, the old value."""
    return F.when(where, value).otherwise(F.col(col))


OVERFLOW_POLICIES = ("raise", "null", "wrap")


def to_int32(col: str | Column, on_overflow: str = "raise") -> Column:
    """A 64-bit integer as 32 bits.

    raise: the job fails on a value outside the 32-bit range (ANSI cast);
    null: such a value becomes NULL;
    wrap: the low 32 bits read as a signed integer.
    """
    c = _c(col)
    if on_overflow == "raise":
        return F.when(
            c.between(-(2**31), 2**31 - 1) | c.isNull(), c
        ).otherwise(F.raise_error(F.concat(F.lit("CAST_OVERFLOW: "), c.cast("string"), F.lit(" is out of the 32-bit range")))).cast(T.IntegerType())
    if on_overflow == "null":
        return c.try_cast(T.IntegerType())
    if on_overflow == "wrap":
        low = F.pmod(c, F.lit(2**32))
        return F.when(low >= F.lit(2**31), low - F.lit(2**32)).otherwise(low).cast(T.IntegerType())
    raise ValueError(f"on_overflow must be one of {OVERFLOW_POLICIES}")


def utc_instant(text: str) -> Column:
    """A timestamp literal for 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    dt = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit((dt - epoch) // _dt.timedelta(microseconds=1)))


def in_span(ts: str | Column = "timestamp", span: tuple[str, str] = DEFAULT_SPAN) -> Column:
    """Timestamp inside [start, end), UTC; NULL counts as outside."""
    c = _c(ts)
    start, end = span
    return (c >= utc_instant(start)) & (c < utc_instant(end)) & c.isNotNull()


_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_DOTTED = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
IPV4_PATTERN = rf"\A{_DOTTED}\z"
_H = r"[0-9A-Fa-f]{1,4}"
# RFC 4291 text forms: eight groups, or '::' standing for one or more zero
# groups, optionally ending in a dotted IPv4 address.
IPV6_PATTERN = (
    r"\A("
    rf"({_H}:){{7}}{_H}|({_H}:){{6}}{_DOTTED}|::({_H}(:{_H}){{0,6}})?|::({_H}:){{0,5}}{_DOTTED}|"
    + "|".join(rf"{_H}(:{_H}){{{n - 1}}}::({_H}(:{_H}){{0,{6 - n}}})?" for n in range(1, 7)) + "|"
    + "|".join(rf"{_H}(:{_H}){{{n - 1}}}::({_H}:){{0,{5 - n}}}{_DOTTED}" for n in range(1, 6))
    + rf"|({_H}:){{7}}:"
    r")\z"
)


def valid_ip(col: str | Column = "ip") -> Column:
    """True for a dotted-quad IPv4 address (0-255, no sign or space) or an
    IPv6 address in standard text form; NULL input gives NULL."""
    c = _c(col)
    return c.rlike(IPV4_PATTERN) | c.rlike(IPV6_PATTERN)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str | Column = "timestamp") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_c(ts)), _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column = "timestamp") -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(_floor_div(F.unix_micros(_c(ts)), _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR))


def _floor_div(value: Column, unit: int) -> Column:
    """Exact integer floor division of a long (also for negative values)."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def row_digest(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of the columns' values that together tell rows apart.

    Spark's hash passes over NULLs, so which columns are NULL is hashed too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"__digest{seed}") for seed in (1, 2)]
