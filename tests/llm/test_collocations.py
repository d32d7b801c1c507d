"""Phrases against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from incidentkit.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int"


def plain_collocations(rows, least=10, top=2000):
    found = set()
    pieces = defaultdict(list)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]
    for lang, own in pieces.items():
        f = Counter(tuple(p[i : i + k]) for p in own for k in (1, 2, 3) for i in range(len(p) - k + 1))
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scores = []
        for p, a in frequent.items():
            if 100 * longer[p] >= 50 * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scores.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scores)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return found


@pytest.mark.parametrize("ranked, top", [(1 << 18, 2000), (15, 2000), (15, 7)])
def test_phrases_equal_plain_counting(spark, ranked, top):
    rng = random.Random(1)
    words = ["New", "york", "été", "a|b", "the", "of", "x" * 200, "1", "Ende", "日本"]
    say = lambda: " ".join(rng.choices(words, range(12, 2, -1), k=rng.randint(1, 30)))
    rows = [(f"{say()}, {say()}\n{say()}  {rng.random()}", rng.choice(["en", "de", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", "en"), (" \t. ", "fr"), ("same words here " * 3_000, "de"), (rows[0][0], "en"), (rows[0][0], "en")]
    docs = spark.createDataFrame([(i, t, lang, 5) for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in collocations.collocations(docs, ranked=ranked, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(rows, top=top)


def test_no_documents_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_and_empty_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "DENSE", 500)
    rng = np.random.default_rng(2)
    a, b = (np.where(rng.random(20_000) < 0.9, rng.integers(0, 40, 20_000) + 2048, rng.integers(0, 1 << 18, 20_000)).astype(np.int32) for _ in "ab")
    found = {(x, y): n for x, y, n in zip(*(part.tolist() for part in collocations.counted_cells(a, b)))}
    assert found == Counter(zip(a.tolist(), b.tolist()))


def test_large_counts_are_exact(spark):
    a, l, r = 990_000_000_000, 990_000_000_000, 990_000_000_001
    phrases = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, a long")
    counts = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, n long")
    assert collocations.scored(phrases, counts).first().score == 1_000_000 * a * a // (l * r)
