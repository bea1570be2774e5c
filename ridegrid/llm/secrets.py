"""Secrets in texts: well-known forms, and literals that code or configuration gives to sensitive names.

Three patterns find assignments to password-like names, cloud access keys and long hexadecimal runs.
A small lexer then reads source and configuration syntax (``name = "literal"``, ``name: literal``,
``"name": "literal"``, ``name := 'a' + 'b'``) into name-literal pairs.  A name that is given another
name takes over the literal behind it, so a constant that is later passed to ``password`` counts as a
password.  Each literal is scored by the names that it reaches and by how random it looks; those at or
above a threshold become spans of kind ``literal``.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.tables import read_table


class Span(NamedTuple):
    kind: str
    start: int
    end: int


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

#: How strongly a part of a name says that its value is secret.
NAME_PARTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "key": 0.6,
    "access": 0.3, "signing": 0.5, "encryption": 0.5, "bearer": 0.8, "session": 0.3, "salt": 0.5,
    "public": -0.8, "name": -0.6, "url": -0.6, "path": -0.6, "file": -0.6, "id": -0.4, "type": -0.8,
    "length": -0.8, "count": -0.8, "primary": -0.5, "foreign": -0.5,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|dummy|x{4,}|\*{3,}|\$\{|<[a-z_ -]+>|^(true|false|null|none)$",
                         re.IGNORECASE)
#: Literals that score at least this much are reported.
THRESHOLD = 0.6

NAME = r"[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+"
TARGET = re.compile(rf"""(?<![\w$.-])({NAME})["'\]]*+[ \t]*+(?::=|=>|=(?!=)|:(?!//|:))[ \t]*+""", re.ASCII)
ATOM = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|([^\s,;"'`(){}\[\]]++)""")
JOIN = re.compile(r"[ \t]*+\+[ \t]*+")


def name_weight(name: str) -> float:
    """Between 0 and 1: the summed weights of the parts of a snake, kebab, dotted or camel case name."""
    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    parts = [p for p in re.split(r"[^A-Za-z0-9]+", spaced.lower()) if p]
    if "api" in parts and "key" in parts:
        return 1.0
    return min(1.0, max(0.0, sum(NAME_PARTS.get(p, 0.0) for p in parts)))


def literal_weight(value: str) -> float:
    """Between 0 and 1: long values of many different characters look like secrets, placeholders do not."""
    if len(value) < 6 or " " in value.strip() or PLACEHOLDER.search(value):
        return 0.0
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    mixed = any(c.isdigit() for c in value) or bool(re.search(r"[a-z][A-Z]|[^\w]", value))
    return min(1.0, bits / 3) * (1.0 if mixed else 0.5)


def literal_spans(text: str) -> list[Span]:
    """Spans of literals whose best name, followed through constants, makes them likely secrets."""
    if "=" not in text and ":" not in text:
        return []
    assignments: list[tuple[str, str | None, list[tuple[int, int]]]] = []
    position = 0
    while target := TARGET.search(text, position):
        position = at = target.end()
        pieces, bare = [], None
        while atom := ATOM.match(text, at):
            pieces.append(atom.span(atom.lastindex))
            bare = atom[4] if len(pieces) == 1 else None
            position = atom.end() if atom.lastindex < 4 else position
            if not (plus := JOIN.match(text, atom.end())):
                break
            at = plus.end()
        if not pieces:
            continue
        named = bare is not None and re.fullmatch(NAME, bare, re.ASCII)
        assignments.append((target[1], bare if named else None, pieces))
    # A bare word is a name if the text assigns it.  Otherwise one with digits is an unquoted literal.
    assigned = {name for name, _, _ in assignments}
    literals: dict[str, int] = {}
    aliases: list[tuple[str, str]] = []
    best: dict[int, float] = {}

    def score(name: str, literal: int) -> None:
        weight = name_weight(name)
        if weight > 0:
            best[literal] = max(best.pop(literal, 0.0), weight)

    for place, (name, bare, _) in enumerate(assignments):
        if bare is not None and bare != name and bare in assigned:
            aliases.append((name, bare))
        elif bare is None or any(c.isdigit() for c in bare):
            literals[name] = place
            score(name, place)
    for name, literal in follow_aliases(literals, aliases):
        score(name, literal)
    weights: dict[tuple[int, int], float] = {}
    values: dict[tuple[int, int], float] = {}
    for literal, weight in best.items():
        pieces = assignments[literal][2]
        value = literal_weight("".join(text[a:b] for a, b in pieces))
        for piece in pieces:
            weights[piece] = max(weights.get(piece, 0.0), weight)
            values[piece] = value
    return [Span("literal", *piece) for piece, weight in weights.items()
            if piece[0] < piece[1] and weight * values[piece] >= THRESHOLD]


def follow_aliases(literals: dict[str, int], aliases: list[tuple[str, str]]) -> Iterator[tuple[str, int]]:
    """Each alias ``name, other`` that leads to a literal, as ``name, literal``; aliases in a circle lead to none.

    A name with a literal of its own keeps it for those that take it over; otherwise the first one found counts.
    Aliases count as read from top to bottom, again and again; each is looked at once, when its other name is known.
    """
    known = dict(literals)
    waiting: dict[str, list[int]] = defaultdict(list)
    for place, (_, other) in enumerate(aliases):
        waiting[other].append(place)
    due = [(0, place) for other in known for place in waiting.pop(other, ())]
    heapify(due)
    while due:
        reading, place = heappop(due)
        name, other = aliases[place]
        yield name, known[other]
        if name not in known:
            known[name] = known[other]
            for later in waiting.pop(name, ()):
                heappush(due, (reading + (later < place), later))


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text in order of start, then of kind; code point positions, end exclusive.

    A literal that lies wholly inside one span of the fixed patterns is not reported again; one that reaches
    beyond it is.  No text has no spans.
    """
    if not text:
        return []
    spans = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: s.start)
    starts = [s.start for s in spans]
    reach = list(accumulate((s.end for s in spans), max, initial=0))
    spans += [s for s in literal_spans(text) if reach[bisect_right(starts, s.start)] < s.end]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret, or run of overlapping secrets, replaced by a mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], mark]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def secret_report(text: Column) -> Column:
    """Struct with the counts per fixed pattern, a digest of their spans, and all spans as text."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            spans = find_secrets(value)
            base = [s for s in spans if s.kind in BASE_KINDS]
            counts = Counter(s.kind for s in base)
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append((*(counts[k] for k in BASE_KINDS), digest, _listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return report(text)


def redacted(text: Column) -> Column:
    """The text column with its secrets replaced by a mark; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore").astype(object)

    return clean(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, digest and positions."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", secret_report(F.col("text")).alias("found")).select("doc_id", "found.*")


def redact_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their secrets replaced; a character count column follows the new text."""
    clean = documents.withColumn("text", redacted(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(
            documents.schema["n_chars"].dataType))
    return clean
