"""Encoding through a trie of words against the tokenizer itself.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incidentkit.llm import bpe_trie, jobs

ODD = [
    (None, None), (1, None), (2, ""), (3, " \n\t "), (4, "x" * 30_000), (5, "word " * 9_000), (5, "word " * 9_000),
    (6, "A<|startoftext|>b <|endoftext|>"), (7, "x y  z　"), (8, "ΑΣ İ é 日本語 12½"), (9, "don't we'll'LL </w> ..."),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe_trie.TrieEncoder(path)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("abehinorst' .,1é́ "), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_is_encoded_as_the_tokenizer_does(encoder, tokenizer, text):
    assert encoder.encode(pa.array([text])).to_pylist()[0] == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_full_store_changes_nothing(path, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe_trie, "REMEMBERED", 50)
    small, rng = bpe_trie.TrieEncoder(path), random.Random(1)
    monkeypatch.setattr(small._words, "_remembered", 60)
    for _ in range(20):
        text = " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 12))) for _ in range(40))
        assert small.encode(pa.array([text, None])).to_pylist() == [ tokenizer.encode(text, add_special_tokens=False).ids, []]


def test_documents_round_trip(spark, path, tokenizer):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in ODD], "doc_id long, text string, ids array<int>")
    rows = bpe_trie.decoded(bpe_trie.encoded(docs, path), path).collect()
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in ODD]
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in rows) == Counter(
        (i, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want
    )
    empty = bpe_trie.encoded(docs.limit(0), path)
    assert bpe_trie.decoded(empty, path).count() == 0


def test_digests_of_a_table(spark, tmp_path, tokenizer):
    spark.createDataFrame(ODD, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter(tuple(r) for r in jobs.encode_by_trie(spark, str(tmp_path)).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in ODD]
    assert found == Counter(
        (i, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))) for i, ids in want
    )
