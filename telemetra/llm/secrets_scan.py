"""Secrets in documents: fixed patterns, and literals assigned to sensitive names.

Patterns find secrets by their own shape. Others look like any word and only
their name gives them away, so texts are also read as source or configuration:

1. a lexer finds assignments: ``name = "x"``, ``name: x``, ``"name": "x"``,
   ``name => 'x'``, typed and exported names, XML elements, and entries that
   give ``name`` and ``value`` apart;
2. literals joined by ``+`` and names of earlier constants are followed, so in
   ``a = "x"`` and ``login.password = a`` the first line's literal is the password;
3. a literal is scored by the words in the names it reaches and by its own make:
   length, kinds of characters, no blanks, no placeholder.

A null or empty text has no secrets, and long texts are read to their end. Every
sum is followed once and every quote to its partner, so time grows with the
text's length. Repeated rows each get the same answer.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from telemetra.llm.tables import read

#: Kind, pattern, the group whose length counts, and its least length. A match that is too short still uses up its text.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
LITERAL = "literal"
KINDS = (*(kind for kind, *_ in PATTERNS), LITERAL)

#: How much a word in a name tells of a secret.
SENSITIVE = {
    "password": 4, "passwd": 4, "passphrase": 4, "passwort": 4, "pwd": 4, "pass": 3, "secret": 4, "secrets": 4,
    "credential": 4, "credentials": 4, "apikey": 4, "token": 3, "private": 2, "access": 2, "auth": 2, "api": 2,
    "signing": 2, "encryption": 2, "master": 1, "key": 2, "client": 1, "bearer": 3,
}
#: Words that make a name speak of something about a secret, not of the secret.
HARMLESS = {
    "public", "name", "names", "file", "path", "url", "uri", "type", "length", "size", "count", "max", "min", "limit",
    "expiry", "expires", "ttl", "policy", "hint", "label", "field", "id", "prompt", "endpoint", "header", "algorithm",
}
PLACEHOLDER = re.compile(r"example|changeme|change_me|placeholder|your[-_]?|dummy|redacted|undefined|xxx|\*\*\*|\.\.\.|1234567", re.I)
#: Least sum of a name's and a literal's score, and the characters that a secret of this kind has.
ENOUGH, SHORTEST, LONGEST = 7, 8, 4096

_NAME = r"[A-Za-z_$][A-Za-z0-9_$.-]*+"
#: A name and the sign that gives it a value; a type may stand between them.
_TARGET = re.compile(rf"""(?<![A-Za-z0-9_$.-])-{{0,2}}({_NAME})["'\]]{{0,2}}[ \t]*+
    (?::[ \t]*+[A-Za-z_][A-Za-z0-9_.\[\]]*+[ \t]*+=(?!=)|=>|:=|=(?![=~])|:(?![:/=])|(?<=[A-Za-z0-9_])>(?=[^<>\s]++</))[ \t]*+""",
                     re.ASCII | re.VERBOSE)
_VALUE = re.compile(r"""(["'`])((?:(?!\1)[^\\\n]|\\.)*+)\1|([^\s"'`,;:=(){}\[\]<>]++=*+)(\(?)""")
_JOIN = re.compile(r"\s*+\+\s*+")
_REFERENCE = re.compile(rf"\$?\{{?\{{?\s*({_NAME})\s*\}}?\}}?", re.ASCII)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Constant(NamedTuple):
    """A value and where its literals stand; bare words are not quoted."""

    value: str
    spans: tuple[tuple[int, int], ...]
    quoted: bool


def _value(text: str, at: int, known: dict[str, Constant], joins: bool) -> tuple[Constant | None, int]:
    """The constant written at a place, or None where something else is; and where it ends."""
    value, spans, quoted = "", (), True
    while found := _VALUE.match(text, at):
        at = found.end()
        _, inside, bare, call = found.groups()
        written = inside if bare is None else bare
        reference = _REFERENCE.fullmatch(written)
        if call:
            return None, at
        if reference and reference[1] in known:
            part = known[reference[1]]
        else:
            part = Constant(written, (found.span(2 if bare is None else 3),) if written else (), bare is None)
        value, spans, quoted = value + part.value, spans + part.spans, quoted and part.quoted
        if len(value) > LONGEST:
            return None, at
        joined = joins and _JOIN.match(text, at)
        if not joined:
            break
        at = joined.end()
    return (Constant(value, spans, quoted) if value else None), at


def name_score(name: str) -> int:
    words = {w.lower() for w in _WORDS.findall(name)}
    return 0 if words & HARMLESS else min(4, sum(SENSITIVE.get(w, 0) for w in words))


def literal_score(constant: Constant) -> int:
    value = constant.value
    if len(value) < SHORTEST or re.search(r"[\s<>{}]|://", value) or PLACEHOLDER.search(value):
        return 0
    kinds = sum(bool(re.search(kind, value)) for kind in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^A-Za-z0-9]"))
    if kinds < 2 and not constant.quoted:  # a word of a sentence
        return 0
    return kinds + (len(set(value)) >= SHORTEST) + constant.quoted


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name."""
    known: dict[str, Constant] = {}
    found: set[tuple[int, int]] = set()
    entry, read_to = None, 0
    for target in _TARGET.finditer(text):
        # Sums are followed once; an assignment inside one has its first part as value.
        constant, end = _value(text, target.end(), known, target.start() >= read_to)
        read_to = max(read_to, end)
        if constant is None:
            continue
        name = target[1]
        if name in ("name", "key"):  # its value may follow as an entry of its own
            entry = constant.value
        elif name == "value" and entry:
            name, entry = entry, None
        known[name] = constant
        score = name_score(name)
        if score and score + literal_score(constant) >= ENOUGH:
            found.update(constant.spans)
    return found


def secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) in code points, by start and then by kind.

    A literal that a pattern's span already covers is not listed again.
    """
    found = [(start, order, stop) for order, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[group]) >= least for start, stop in (m.span(),)]
    covered = sorted((start, stop) for start, _, stop in found)
    furthest, at = 0, 0
    for start, stop in sorted(assigned_secrets(text)):
        while at < len(covered) and covered[at][0] <= start:
            furthest = max(furthest, covered[at][1])
            at += 1
        if stop > furthest:
            found.append((start, len(PATTERNS), stop))
    return [(KINDS[order], start, stop) for start, order, stop in sorted(found)]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("stop", T.IntegerType())]))


@arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    """The secrets of each text of a column, as an array of (kind, start, stop)."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    return pa.array([[dict(zip(("kind", "start", "stop"), s)) for s in secrets(t.as_py() or "")] for t in text], pa.list_(span))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, their digest, and all spans."""
    found = read(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != LITERAL)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
