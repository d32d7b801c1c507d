"""Token ids through distinct words.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from incidentkit.llm import jobs, token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)


@pytest.fixture
def words(path):
    token_files._word_ids.cache_clear()
    return token_files._word_ids(path)


def test_case_and_closing_signs_make_no_new_words(words, monkeypatch):
    met, encode = [], words._encode
    monkeypatch.setattr(words, "_encode", lambda new: met.extend(new) or encode(new))
    words.of_texts(pa.array(["Stone stone STONE stone, stone... Stone!? stone*** café café, café***"]))
    words.of_texts(pa.array(["sTONE café... STONE***"]))
    assert sorted(met) == sorted(["stone", "café", ",", "...", "!?", "***"])


def test_ids_are_those_of_the_tokenizer(words, path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(words, "_remembered", 500)
    tokenizer, rng = Tokenizer.from_file(path), random.Random(3)
    parts = [
        *"abcJHTWYst'.,!?-_(*&<|>09 \n\téÉßİıǰ̱̌́中　", "<|endoftext|>", "<|ENDOFTEXT|>", "endoftext|>",
        "J̌", "H̱.", "İ=", "WE'LL ", "word...", "x'.", "É!? ",
    ]
    for _ in range(40):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(100)]
        assert words.of_texts(pa.array(texts)).to_pylist() == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
