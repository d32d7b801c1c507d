"""Language of documents, with labelled spans where a text mixes languages.

A model holds, for each language, log probabilities of letter triples (hashed to a
fixed number of buckets) and the scripts it is written in, learned from labelled
texts.  To label a text:

1. The script of a word, from code-point ranges, narrows the candidates.
2. Each word gets a score for each candidate from its letter triples.
3. Viterbi finds the best sequence of languages, where every switch costs a
   penalty, so single foreign-looking words don't break up a span.

The language with most letters is the document's; its share of the letters is
the score.  A text without letters, or NULL, is ``und`` with score 0.  Texts are
read whole.  Equal scores go to the language that comes first by name.  Combining
marks are part of the word that they stand in.

Any text is nearest to some language.  ``with_known_language`` also asks how well it
fits: letter triples that a language doesn't have cost much more than its own, and a
text whose letters cost more than halfway between these two is in none of them.

Repeated rows are labelled alike, an empty table gives an empty result, and without
labelled texts every document is ``und``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from incidentkit.llm.common import blocks

BUCKET_BITS = 15
SWITCH_PENALTY = 12.0
#: A language is a candidate in a script that has this share of its letters.
SCRIPT_SHARE = 0.01
_ELSEWHERE = 1e6
#: Part of all triples that a model expects to be of any kind, so that none is impossible.
_STRAY = 0.001

#: Scripts with their first and last code points; letters outside are of script 1.
SCRIPTS = [
    ("latin", 0x0041, 0x024F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x0370, 0x03FF), ("greek", 0x1F00, 0x1FFF),
    ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F),
    ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F),
    ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x2FFFF),
]
SCRIPT_NAMES = ["none", "other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Script (0: neither letter nor combining mark) and lower case by code point."""
    chars = [chr(i) for i in range(0x30000)]
    script = np.array([c.isalpha() or unicodedata.category(c)[0] == "M" for c in chars], np.uint8)
    for name, first, last in SCRIPTS:
        script[first : last + 1] *= SCRIPT_NAMES.index(name)
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(chars)], np.uint32)
    return script, lower


def _code_points(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.minimum(points, 0x2FFFF)


def _triples(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Script and bucket of the letter triple around each position; not letters count as one sign."""
    script, lower = _letters()
    scripts = script[points]
    signs = np.where(scripts > 0, lower[points], 0)
    framed = np.concatenate([[np.uint32(0)], signs, [np.uint32(0)]])
    mixed = (framed[:-2] * np.uint32(0x9E3779B1) + framed[1:-1]) * np.uint32(0x85EBCA77) + framed[2:]
    return scripts, (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language
    elsewhere: np.ndarray  # script x language: what a word in a script costs a language not written in it
    least_fit: np.ndarray  # by language: mean score per letter that a text must reach


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from (text, lang).  What reaches the driver is bounded by languages times buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in blocks(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                scripts, buckets = _triples(_code_points(text))
                own = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + len(SCRIPT_NAMES), np.int64))
                np.add.at(own, buckets[scripts > 0], 1)
                own[1 << BUCKET_BITS :] += np.bincount(scripts, minlength=len(SCRIPT_NAMES))
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(own[used])], ["lang", "cell", "n"]
            )

    rows = (
        labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(count, "lang string, cell long, n long")
        .groupBy("lang", "cell").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.zeros(((1 << BUCKET_BITS) + len(SCRIPT_NAMES), max(1, len(languages))))
    place = {name: i for i, name in enumerate(languages)}
    counts[rows.column("cell").to_numpy(), [place[n] for n in names]] = rows.column("n").to_numpy()
    triples, scripts = counts[: 1 << BUCKET_BITS], counts[1 << BUCKET_BITS :]
    scripts[0] = 0
    rare = scripts < SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    rare &= ~rare.all(axis=1, keepdims=True)  # nobody's script narrows nothing
    shares = triples / np.maximum(1, triples.sum(axis=0))
    chances = np.log((1 - _STRAY) * shares + _STRAY / len(triples))
    least_fit = ((shares * chances).sum(axis=0) + np.log(_STRAY / len(triples))) / 2
    return LanguageModel(languages, chances.astype(np.float32), (rare * -_ELSEWHERE).astype(np.float32), least_fit)


def _words(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and scores of each run of letters and their marks."""
    scripts, buckets = _triples(_code_points(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], scripts > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) and not any(map(str.isalpha, text)):
        starts = ends = edges[:0]
    if not len(starts):
        return starts, ends, np.empty((0, len(model.languages)), np.float32)
    inside = np.flatnonzero(scripts)
    firsts = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    scores = np.add.reduceat(model.scores[buckets[inside]], firsts, axis=0)
    return starts, ends, scores + model.elsewhere[scripts[starts]]


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; ``scores`` holds the words of all texts, one text after the other.

    All texts take each step together, longest first, so a step is one array operation.
    """
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    came = np.empty(scores.shape, np.uint16)
    path = np.empty(len(scores), np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        at = begins[:n] + step
        came[at] = np.where(now >= switched, own, top[:, None])
        best[:n] = np.maximum(now, switched) + scores[at]
    last = best.argmax(axis=1).astype(np.uint16) if len(lengths) else own[:0]
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        path[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return path


def _labelled(texts: list[str | None], model: LanguageModel, penalty: float) -> list[tuple[str, float, str, bool]]:
    """As ``label``, and whether the text fits its language."""
    if not model.languages:
        return [("und", 0.0, "", False)] * len(texts)
    found = [_words(t or "", model) for t in texts]
    lengths = np.array([len(f[0]) for f in found], np.int64)
    path = viterbi(np.concatenate([f[2] for f in found]) if found else np.empty((0, 1)), lengths, penalty)
    labels, at = [], 0
    for (starts, ends, scores), n in zip(found, lengths.tolist()):
        own, at = path[at : at + n], at + n
        if not n:
            labels.append(("und", 0.0, "", False))
            continue
        letters = np.bincount(own, weights=ends - starts, minlength=len(model.languages))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(own.astype(np.int32))) + 1, [n]])
        spans = ",".join(f"{model.languages[own[a]]}:{starts[a]}:{ends[b - 1]}" for a, b in zip(cuts[:-1], cuts[1:]))
        top = int(letters.argmax())
        fits = scores[np.arange(n), own].sum() >= model.least_fit[top] * letters.sum()
        labels.append((model.languages[top], float(letters[top] / letters.sum()), spans, bool(fits)))
    return labels


def label(texts: list[str | None], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[tuple[str, float, str]]:
    """(language, share of letters, spans as lang:start:end) of each text; positions are code points."""
    return [found[:3] for found in _labelled(texts, model, penalty)]


def predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            columns = list(zip(*label(batch.column("text").to_pylist(), shared.value))) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.string())],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, spans string")


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents that fit a language which has at least the share ``least`` of their letters, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            labels = _labelled(batch.column("text").to_pylist(), shared.value, SWITCH_PENALTY)
            yield batch.filter(pa.array([fits and score >= least for _, score, _, fits in labels], pa.bool_()))

    return docs.mapInArrow(keep, StructType(docs.schema.fields))
