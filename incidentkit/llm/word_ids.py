"""Token ids of texts through their distinct words.

For tokenizers that drop white space and never join characters across it: then the
ids of a text are those of its words, one after the other.  Arrow cuts a block of
texts into words and finds the distinct ones, so Python only meets words that
weren't met lately, and no word takes the memory of a Python object.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by a Python worker.
REMEMBERED = 600_000
#: Bytes of words remembered at most, besides those of the block at hand.
REMEMBERED_BYTES = 64 << 20
#: Words encoded in one call, which bounds the memory that the tokenizer takes for them.
AT_ONCE = 20_000
#: Latin letters.  Not İ: its lower case ends in a combining dot, which joins the signs after it.
LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"


def added_tokens(tokenizer) -> dict[str, int]:
    """Ids of the tokens that are found inside texts before words are cut, such as end marks.

    Raises ValueError if one of them also takes in white space or is only found in normalised text.
    """
    added = json.loads(tokenizer.to_str())["added_tokens"]
    if any(token[how] for token in added for how in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError("added tokens that depend on what is around them aren't supported")
    return {token["content"]: token["id"] for token in added}


def signs_apart(tokenizer) -> str:
    """Signs that, alone or in a row, are always encoded apart from the letters before them; none if unsure.

    Left out are the apostrophe, which may begin a short form, and signs that added tokens contain.
    """
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    inside = "'" + "".join(added_tokens(tokenizer))
    signs = "".join(sign for sign in string.punctuation if sign not in inside)
    apart = all(ids(word + end) == ids(f"{word} {end}") for word in ("a", "Word", "we'll", "año", "Cafè") for end in [*signs, signs])
    return signs if apart else ""


def ignores_case(tokenizer) -> bool:
    """Whether A to Z are encoded like a to z."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    words = (*string.ascii_uppercase, string.ascii_uppercase, "Word", "WE'LL", "X1Y")
    return all(ids(word) == ids(word.lower()) for word in words)


class WordIds:
    """Looks up the ids of words; ``encode`` gives those of new ones, as a list array.

    ``marks`` are strings that are words of their own wherever they stand.  So are
    ``signs`` between a letter and the end of a word.  With ``any_case``, words that
    differ only in A to Z and a to z have the same ids.  Both leave fewer distinct words.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], marks: list[str],
        signs: str = "", any_case: bool = False, remembered: int = REMEMBERED,
    ):
        self._encode, self._marks, self._any_case, self._remembered = encode, marks, any_case, remembered
        self._endings = signs and rf"({LETTER})([{re.escape(signs)}]+)([\x20\x09-\x0D]|$)"
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; none for NULL."""
        texts = pc.fill_null(texts, "")
        for mark in self._marks:
            texts = pc.replace_substring(texts, mark, f" {mark} ")
        if self._endings:
            texts = pc.replace_substring_regex(texts, self._endings, r"\1 \2\3")
        cut = pc.ascii_split_whitespace(texts)
        words = cut.flatten().dictionary_encode()
        distinct, which = words.dictionary, words.indices
        if self._any_case:
            distinct = self._lower(distinct).dictionary_encode()
            distinct, which = distinct.dictionary, distinct.indices.take(which)
        ids = self._ids_of(distinct, which)
        # From words to texts: both count from the start of this block.
        first = pc.subtract(cut.offsets, cut.offsets[0])
        return pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]).take(first), ids.flatten())

    def _lower(self, words: pa.Array) -> pa.Array:
        """Lower-cased, except where that could make a mark or change how accents join letters."""
        plain = pc.string_is_ascii(words)
        for mark in self._marks:
            plain = pc.and_not(plain, pc.match_substring(words, mark, ignore_case=True))
        return pc.if_else(plain, pc.ascii_lower(words), words)

    def _ids_of(self, distinct: pa.Array, which: pa.Array) -> pa.ListArray:
        """Ids of the words that ``which`` picks from ``distinct``; new ones are encoded and remembered."""
        known = pc.index_in(distinct, self._words)
        is_new = pc.is_null(known).to_numpy(zero_copy_only=False)
        places = pc.fill_null(known, 0).to_numpy().copy()
        new = distinct.filter(pa.array(is_new))
        if len(self._words) + len(new) > self._remembered or self._words.nbytes + new.nbytes > REMEMBERED_BYTES:
            met = pc.drop_null(known)  # words of this block stay
            self._words, self._ids = self._words.take(met), self._ids.take(met)
            places = np.cumsum(~is_new, dtype=np.int32) - 1
        if len(new):
            places[is_new] = np.arange(len(self._words), len(self._words) + len(new))
            self._words = pa.concat_arrays([self._words, new])
            parts = [self._encode(new.slice(i, AT_ONCE).to_pylist()) for i in range(0, len(new), AT_ONCE)]
            self._ids = pa.concat_arrays([self._ids, *parts])
        return self._ids.take(pa.array(places).take(which))
