"""Byte-pair encoding through a trie of words, and decoding.

Byte-pair merges have a property that makes prefixes reusable: the tokens of a
prefix are those of a shorter prefix and one more, its last token.  So one token
per trie node is enough to know the encoding of every word below it:

1. The distinct words of a block of texts that weren't met lately are cut into
   pieces by the tokenizer's own rules and inserted into a trie.
2. The trie is walked depth first.  The last token of a node is the one vocabulary
   entry ending there that stays apart from the last token before it when both are
   merged together.  A shared prefix is worked out once, and only the path to the
   current node is held.
3. A text's ids are those of its words, in order.

This holds for tokenizers that drop white space and never join across it.  An
added token inside a text, such as an end mark, is a word of its own.  NULL texts are encoded like empty ones, as no ids.  Repeated
rows stay, an empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from incidentkit.llm import word_ids
from incidentkit.llm.common import byte_blocks

#: Steps through the vocabulary, and pairs of tokens known to merge or not, that a Python worker remembers.
REMEMBERED = 300_000
#: What a single character is made of: no parts, ever.
_WHOLE = ("", "", math.inf)
_SPACE = re.compile(r"\s")


class TrieEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        #: Ids as packed 32-bit integers, ready to be joined.
        self.vocabulary = {token: struct.pack("<i", number) for token, number in model["vocab"].items()}
        self._end = model["end_of_word_suffix"] or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._parts: dict[str, tuple[str, str, float]] = {}
        #: Tokens that their own characters merge to; no encoding holds another one.
        self._reached = {part for pair in self._ranks for part in pair} | self.vocabulary.keys()
        self._reached -= {a + b for a, b in self._ranks}
        made = set(self._reached)
        for (a, b), rank in self._ranks.items():
            if a + b in made or not {a, b} <= made:
                raise ValueError("each token must come from one merge, listed after those of its parts")
            made.add(a + b)
            if {a, b} <= self._reached and not self._merge_across(a, b, rank):
                self._reached.add(a + b)
            self._parts[a + b] = a, b, rank
        bodies = {token.removesuffix(self._end) for token in self.vocabulary}
        self._begins = {body[:n] for body in bodies for n in range(len(body) + 1)}
        self._tokenizer = Tokenizer.from_file(path)
        added = word_ids.added_tokens(self._tokenizer)
        self._added = {token: struct.pack("<i", number) for token, number in added.items()}
        self._apart: dict[tuple[str, str], bool] = {}
        self._steps: dict[str, tuple[str, list[tuple[str, int]]]] = {}
        self._words = word_ids.WordIds(
            self.encode_words, list(added), word_ids.signs_apart(self._tokenizer), word_ids.ignores_case(self._tokenizer)
        )

    def _merge_across(self, left: str, right: str, limit: float = math.inf) -> bool:
        """Whether a merge joins the end of ``left`` to the start of ``right``, both made before ``limit``.

        While a token grows, its last part stands at the border until it is merged into
        a longer one.  Two parts join if their merge comes before each is taken up; of
        equal merges the left one comes first.
        """
        end, end_taken = left, limit
        while end:
            start, start_taken = right, limit
            while start:
                rank = self._ranks.get((end, start), math.inf)
                if rank < end_taken and rank <= start_taken:
                    return True
                start, _, start_taken = self._parts.get(start, _WHOLE)
            _, end, end_taken = self._parts.get(end, _WHOLE)
        return False

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        if len(self._apart) >= REMEMBERED:
            self._apart.clear()
        apart = self._apart[left, right] = right in self._reached and not self._merge_across(left, right)
        return apart

    def _step(self, key: str) -> tuple[str, list[tuple[str, int]]]:
        """For text ending in ``key``: its longest end that begins a token, and the tokens that end it."""
        body = key.removesuffix(self._end) if self._end else key
        begins = next((key[i:] for i in range(len(body)) if key[i:] in self._begins), "")
        found = begins, [(key[i:], len(body) - i) for i in range(len(body)) if key[i:] in self.vocabulary]
        if len(self._steps) >= REMEMBERED:
            self._steps.clear()
        self._steps[key] = found
        return found

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct piece, by one walk through their trie.

        Sorted pieces are the trie's leaves from left to right, so the part that a piece
        shares with the one before it is the part of the path that stays.
        """
        found: dict[str, bytes] = {}
        # The path: at each depth the last token, its length, and the longest end that begins a token.
        path = [("", 0, "")]
        before = ""
        for piece in sorted(set(pieces)):
            inner = len(piece) - 1
            keep = min(len(os.path.commonprefix((before, piece))), inner, len(path) - 1)
            del path[keep + 1 :]
            for depth in range(keep, len(piece)):
                key = path[depth][2] + piece[depth] + (self._end if depth == inner else "")
                end, candidates = self._steps.get(key) or self._step(key)
                for token, length in candidates:
                    left = path[depth + 1 - length][0]
                    apart = self._apart.get((left, token))
                    if self._stay_apart(left, token) if apart is None else apart:
                        path.append((token, length, end))
                        break
                else:  # a character that the vocabulary lacks gives no id
                    path.append(("", 1, end))
            ids, depth = [], len(piece)
            while depth > 0:
                token, length, _ = path[depth]
                if token:
                    ids.append(self.vocabulary[token])
                depth -= length
            found[piece] = b"".join(reversed(ids))
            path.pop()  # it carries the word end
            before = piece
        return found

    def _cut(self, text: str) -> list[tuple[str, int]]:
        """The pieces that the tokenizer encodes on their own, with the word each begins in.

        Words are counted by single spaces.
        """
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        placed = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        bounds = np.cumsum([len(word) + 1 for word in text.split(" ")])
        owners = np.searchsorted(bounds, [begin for _, (begin, _) in placed], side="right")
        return list(zip((piece for piece, _ in placed), owners.tolist()))

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Ids of distinct words, which hold no ASCII white space."""
        cut: dict[str, list[str]] = {word: [] for word in words}
        # One call cuts all words, but for those with other white space inside.
        plain = [word for word in words if word and word not in self._added and not _SPACE.search(word)]
        for piece, owner in self._cut(" ".join(plain)):
            cut[plain[owner]].append(piece)
        for word in cut.keys() - set(plain) - self._added.keys():
            cut[word] = [piece for piece, _ in self._cut(word)]
        ids = self.encode_pieces(piece for pieces in cut.values() for piece in pieces)
        packed = [self._added.get(word) or b"".join([ids[piece] for piece in pieces]) for word, pieces in cut.items()]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; none for NULL."""
        return self._words.of_texts(texts)


@lru_cache(maxsize=1)
def _encoder(path: str) -> TrieEncoder:
    """One encoder per worker process, kept from task to task."""
    return TrieEncoder(path)


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (doc_id, text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in byte_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encoder.encode(batch.column("text"))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """``rows`` (doc_id, ids) with the column ``text`` that the ids decode to.

    A tokenizer without a decoder of its own gives its tokens with spaces between them.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        size = max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1
        names = pa.array([tokenizer.id_to_token(i) for i in range(size)], pa.string())
        for batch in byte_blocks(batches, "ids"):
            ids = batch.column("ids")
            if tokenizer.decoder is None:
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                tokens = pa.ListArray.from_arrays(offsets, names.take(ids.flatten()))
                texts = pc.binary_join(tokens, " ")
            else:
                texts = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, texts], ["doc_id", "ids", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
