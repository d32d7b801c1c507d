"""Credentials in texts, found by fixed patterns and by lexing assignments.

Fixed patterns find passwords and tokens assigned in place (``assign``), access
key ids (``access``) and long hexadecimal strings (``hex``).

The lexer then reads a text as source or configuration: it cuts lines into names,
strings (triple quotes and escapes included), operators and bare values, and pairs each
literal with the name it is assigned to (``name = "literal"``, ``name: literal``,
``name: type = "literal"``, ``config["name"] = "literal"``).  A literal's score comes from
the words of the names that it reaches and from its shape.  A quoted literal under a
sensitive name counts whatever it is made of, so passphrases of plain words do too; a bare
one without digits may just be another name and takes a more telling name.  ``pair`` spans
are literals under a sensitive name of their own; ``flow`` spans are constants that reach a
sensitive name through other names, wherever in the text these are assigned:

    blob = "Zx81kQpl0"       # flow: reaches db_credential
    db_credential = blob

A NULL text is an empty one.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.llm.common import blocks

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ASSIGNED_MIN = 8
#: A run of these characters matches from its start, so the shortest length can be part of the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
HINTS = re.compile(r"(?:word|wd|ret|ken|key)[\"']?\x20*[:=]", re.A | re.I)

KINDS = ("assign", "access", "hex", "pair", "flow")

#: Strings between triple quotes, double quotes, single quotes and backticks.
STRING = (
    r'''"""([\s\S]*?)"""|\'{3}([\s\S]*?)\'{3}|"((?:[^"\\\n]++|\\.)*+)"|'((?:[^'\\\n]++|\\.)*+)'|`([^`\n]*+)`'''
)
#: What a line is made of; an apostrophe inside a word opens no string.
TOKEN = re.compile(STRING + r"|([A-Za-z_][\w.-]*+)(?:'\w+)*+|([=!<>]=|:=|=>|[:=])|(\n)", re.A)
VALUE = re.compile(rf"\x20*+(?:[rbfuRBFU]{{0,2}}(?:{STRING})|([A-Za-z0-9+/_.=-]++)(?:'\w+)*+)", re.A)
#: A type between the colon after a name and the equals sign before its value.
ANNOTATION = re.compile(r"\x20*+[A-Za-z_][\w.\[\], |]*+=(?!=)", re.A)
STRINGS, NAME, OPERATOR = range(1, 6), 6, 7
COMPARISONS = {"==", "!=", "<=", ">="}
SIGN = re.compile(r"[:=]")
REFERENCE = re.compile(r"[A-Za-z_][\w.]*", re.A)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

#: How much a word in a name speaks for a secret; names with 1.0 or more are sensitive.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "private": 0.5, "access": 0.5, "auth": 0.5, "api": 0.5, "key": 0.5,
    "signing": 0.5, "client": 0.25, "session": 0.25,
    "public": -1.0, "example": -0.5, "count": -1.0, "length": -1.0, "name": -0.5, "id": -0.25, "type": -1.0,
}
LITERAL_MIN = 8
#: What the shape of a literal adds to the score of its name.
BARE_WORD, BLANK = -0.5, -10.0


def name_score(name: str) -> float:
    return sum(NAME_SCORES.get(w.lower(), 0.0) for w in NAME_WORDS.findall(name))


def shape_score(literal: str, quoted: bool) -> float:
    if quoted:
        return 0.0 if literal.strip() else BLANK
    return 0.0 if any(c.isdigit() for c in literal) else BARE_WORD


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns."""
    spans = []
    if HINTS.search(text):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_MIN]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(name, start, end, quoted) of each value assigned; lines without a sign of it are skipped."""
    at = 0
    while sign := SIGN.search(text, at):
        at = max(at, text.rfind("\n", at, sign.start()) + 1)
        name = None
        while token := TOKEN.search(text, at):
            at, kind = token.end(), token.lastindex
            if kind <= NAME:
                name = token[kind]
            elif kind > OPERATOR:
                break
            elif name and token[kind] not in COMPARISONS:
                if token[kind] == ":" and (annotated := ANNOTATION.match(text, at)):
                    at = annotated.end()
                if value := VALUE.match(text, at):
                    at, kind = value.end(), value.lastindex
                    yield name, *value.span(kind), kind in STRINGS
                name = None
        else:
            return


def assignment_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of literals that reach a sensitive name; linear in the text."""
    literals, sources = defaultdict(list), defaultdict(list)
    for name, start, end, quoted in assignments(text):
        if not quoted and REFERENCE.fullmatch(text, start, end):
            sources[name].append(text[start:end])
        if end - start >= LITERAL_MIN:
            literals[name].append((start, end, quoted))
    spans = {}
    reached = set()
    scores = {name: name_score(name) for name in literals.keys() | sources.keys()}
    # The most telling names come first, so each name is followed once, with its best score.
    for top in sorted((n for n in scores if scores[n] >= 1.0), key=lambda n: (-scores[n], n)):
        follow = [top]
        while follow:
            name = follow.pop()
            if name in reached:
                continue
            reached.add(name)
            for start, end, quoted in literals.get(name, ()):
                is_name = not quoted and text[start:end] in scores
                if not is_name and scores[top] + shape_score(text[start:end], quoted) >= 1.0:
                    spans[start, end] = 3 if scores[name] >= 1.0 else 4
            follow += sources.get(name, ())
    return sorted((start, kind, end) for (start, end), kind in spans.items())


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_scan(docs: DataFrame) -> DataFrame:
    """Per document: counts by fixed pattern, a digest of those spans, and all spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base = pattern_spans(text or "")
                kinds = [k for _, k, _ in base]
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                every = sorted({*base, *assignment_spans(text or "")})
                rows.append((*(kinds.count(k) for k in range(3)), digest, _written(every)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
