"""Text keys for tolerant name matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing runs of any Unicode white space (Java regex property),
# which covers the no-break space as well as ordinary spaces and tabs.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def trim_unicode(col: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")


def loose_key(col: str | Column) -> Column:
    """Matching key that ignores case and surrounding white space."""
    return F.lower(trim_unicode(col))


# Whole-word abbreviations that spell out the same place name, as
# (abbreviation, full word) pairs applied to case-folded text.
PLACE_ABBREVIATIONS = [("st", "saint"), ("ste", "sainte"), ("ft", "fort"), ("mt", "mount")]

# Punctuation that only separates words in a place name: hyphens and dashes,
# full stops, commas, apostrophes and typographic quotes.
_WORD_SEPARATORS = r"[\p{Pd}.,'‘’`]+"


@F.pandas_udf(T.StringType())
def fold_accents(names: pd.Series) -> pd.Series:
    """Drop diacritics: compatibility-decompose and remove combining marks.

    Runs on Arrow batches; callers apply it to distinct names, not to rows.
    """

    def fold(value: str) -> str:
        decomposed = unicodedata.normalize("NFKD", value)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return names.map(fold, na_action="ignore")


def place_key(col: str | Column) -> Column:
    """Matching key of a place name that ignores spelling-only differences.

    Case, diacritics, Unicode white space (runs collapse to one space, ends
    are dropped), word-separating punctuation and the abbreviations above are
    ignored; every letter and word otherwise counts, so "Harrow" and
    "Harrow County" keep different keys.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(fold_accents(c))
    text = F.regexp_replace(text, _WORD_SEPARATORS, " ")
    text = F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")
    text = trim_unicode(text)
    for short, full in PLACE_ABBREVIATIONS:
        text = F.regexp_replace(text, rf"\b{short}\b", full)
    return text


def tidy_spelling(col: str | Column) -> Column:
    """The name as written, with white space runs collapsed and ends trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_unicode(F.regexp_replace(c, r"\p{IsWhite_Space}+", " "))
