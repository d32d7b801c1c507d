"""Phrases whose words occur together more often than apart, per language.

Texts are cut into pieces at punctuation and line breaks, and pieces into words.

1. Count words, and give frequent ones ids by rank, so that small ids are common.
2. A pair of neighbours is a cell of a large square that is split into tiles.  Tiles of
   common words are full: ``numpy.bincount`` counts them in place.  The others are
   nearly empty and are counted as sorted cell numbers.  Tasks pass on counts only.
3. Frequent pairs are ranked in turn, and two that overlap in all but their outer words
   are a phrase one word longer, counted the same way.

The ranks travel to all tasks, so they are given to a fixed number of words or pairs,
the most frequent ones.  Phrases with others are counted by their text; a bitmap of
fixed size tells most of the rare ones apart, so that they cost no shuffle.  Every
phrase is counted exactly.

A phrase scores by how much of its weaker half it makes up: see ``scored``.  NULL texts
are empty ones; a NULL language is ``und``.  Repeated rows count again, an empty table
gives no phrases, and further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.llm.common import byte_blocks
from incidentkit.session import staged

#: Words or pairs with an id, and the longest of them in bytes.
RANKED, LONGEST = 1 << 18, 128
#: Words and columns of a tile; it is counted densely from this many pairs on.
TILE, DENSE = 1024, 1 << 17
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 22
BITMAP_BITS = 1 << 26
_BREAK = "."
_COUNTS = "lang string, a int, b int, phrase string, n long"


def _words(texts: pa.Array) -> pa.DictionaryArray:
    """The words of all texts, with a full stop between pieces and after each text."""
    texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+", f" {_BREAK} ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, _BREAK, " ")).flatten().dictionary_encode()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    for batch in byte_blocks(batches, "text"):
        for lang in pc.unique(batch.column("lang")):
            yield lang.as_py(), _words(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            rows = pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), words.dictionary, pa.array(n)], ["lang", "phrase", "n"])
            yield rows.filter(pc.invert(pc.is_in(words.dictionary, pa.array(["", _BREAK]))))

    return _texts(docs).mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def counted_cells(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two id arrays and how often each occurs."""
    wide = int(b.max(initial=0)) // TILE + 1
    tile = (a // TILE).astype(np.int64) * wide + b // TILE
    full = np.flatnonzero(np.bincount(tile) >= DENSE) if len(tile) else tile
    found = []
    sparse = np.ones(len(tile), bool)
    for one in full:
        own = tile == one
        sparse &= ~own
        n = np.bincount((a[own] % TILE).astype(np.int64) * TILE + b[own] % TILE)
        cells = np.flatnonzero(n)
        found.append((cells // TILE + one // wide * TILE, cells % TILE + one % wide * TILE, n[cells]))
    cells, n = np.unique(a[sparse].astype(np.int64) << 32 | b[sparse], return_counts=True)
    found.append((cells >> 32, cells & 0xFFFFFFFF, n))
    return tuple(np.concatenate(part) for part in zip(*found))


def _bit(phrase: Column) -> Column:
    """Place in the bitmap, from 1, of a phrase of one or two words; ``_Ranks.held`` looks there."""
    words = F.split(phrase, " ")
    first, second = F.crc32(F.get(words, F.lit(0))), F.coalesce(F.crc32(F.get(words, F.lit(1))), F.lit(0))
    return (first * 31 + second) % BITMAP_BITS + 1


class _Ranks:
    """What tasks know of the frequent phrases of one or two words: ranks of the most frequent, bits of the others."""

    def __init__(self, frequent: DataFrame, size: int, ranked: int):
        self.size, self._ready = size, {}
        top = frequent.where(F.octet_length("phrase") <= LONGEST).orderBy(F.desc("n"), "lang", "phrase").limit(ranked).toArrow()
        self.phrases: dict[str, pa.Array] = {}
        for lang in pc.unique(top.column("lang")):
            self.phrases[lang.as_py()] = top.filter(pc.equal(top.column("lang"), lang)).column("phrase").combine_chunks()
        # Phrases without a rank are among these; a bit too many only costs time.
        least = pc.min(top.column("n")).as_py() if len(top) == ranked else 0
        others = frequent.where((F.col("n") <= least) | (F.octet_length("phrase") > LONGEST))
        bit = _bit(F.col("phrase"))
        bits = others.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.bitmap = {r.bucket: bytes(r.bits) for r in bits.collect()}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ready": {}}

    def held(self, first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
        """Whether the bitmap holds phrases, from the checksums of their words."""
        if "" not in self._ready:
            flat = np.zeros(BITMAP_BITS // 8, np.uint8)
            for bucket, bits in self.bitmap.items():
                flat[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
            self._ready[""] = flat
        bit = (first * 31 + second) % BITMAP_BITS
        return (self._ready[""][bit >> 3] >> (bit & 7) & 1).astype(bool)

    def _vocabulary(self, lang: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Words in the ranked phrases, the phrases as sorted numbers, and their ranks."""
        key = f"of {lang}"
        if key not in self._ready:
            phrases = self.phrases.get(lang, pa.array([], pa.string()))
            words = pc.split_pattern(phrases, " ").flatten().dictionary_encode()
            cells = words.indices.to_numpy().astype(np.int64).reshape(-1, self.size)
            codes = cells[:, 0] if self.size == 1 else cells[:, 0] << 32 | cells[:, 1]
            order = np.argsort(codes)
            self._ready[key] = words.dictionary, codes[order], order
        return self._ready[key]

    def of(self, lang: str, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """For the phrase beginning at each word: its rank or -1, and whether it may be frequent."""
        vocabulary, codes, order = self._vocabulary(lang)
        at = words.indices.to_numpy()
        place = pc.fill_null(pc.index_in(words.dictionary, vocabulary), -1).to_numpy()[at].astype(np.int64)
        is_word = pc.invert(pc.is_in(words.dictionary, pa.array(["", _BREAK]))).to_numpy(zero_copy_only=False)[at]
        whole, wanted = is_word, place
        if self.size == 2:
            whole = is_word[:-1] & is_word[1:]
            wanted = np.where((place[:-1] >= 0) & (place[1:] >= 0), place[:-1] << 32 | place[1:], -1)
        rank = np.full(len(wanted), -1, np.int64)
        if len(codes):
            near = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            rank = np.where(whole & (codes[near] == wanted), order[near], -1)
        if not self.bitmap:
            return rank, rank >= 0
        sums = np.array([zlib.crc32(w.encode()) for w in words.dictionary.to_pylist()], np.int64)[at]
        held = self.held(sums, 0) if self.size == 1 else self.held(sums[:-1], sums[1:])
        return rank, (rank >= 0) | whole & held


def longer_phrases(docs: DataFrame, frequent: DataFrame, size: int, least: int, ranked: int = RANKED) -> DataFrame:
    """(lang, phrase, n) of the phrases of ``size`` + 1 words that occur ``least`` times.

    ``frequent`` has all phrases of ``size`` words (1 or 2) that do.
    """
    ranks = _Ranks(frequent, size, ranked)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[np.ndarray]] = {}
        held = 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, pairs in gathered.items():
                a, b, n = counted_cells(*np.concatenate(pairs, axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(n)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.nulls(len(n), pa.string()), pa.array(n)], names
                )

        for lang, words in _by_language(batches):
            rank, frequent_here = shared.value.of(lang, words)
            both = np.flatnonzero(frequent_here[:-1] & frequent_here[1:])
            a, b = rank[both], rank[both + 1]
            known = (a >= 0) & (b >= 0)
            gathered.setdefault(lang, []).append(np.stack([a[known], b[known]]).astype(np.int32))
            held += int(known.sum())
            others = both[~known]
            if len(others):
                text = [words.dictionary.take(words.indices.take(pa.array(others + i))) for i in range(size + 1)]
                named = pc.value_counts(pc.binary_join_element_wise(*text, " "))
                none = pa.nulls(len(named), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(named)), none, none, named.field("values"), named.field("counts")], names)
            if held >= GATHERED:
                yield from passed_on()
                gathered, held = {}, 0
        yield from passed_on()

    names = ["lang", "a", "b", "phrase", "n"]
    counts = staged(
        _texts(docs).mapInArrow(count, _COUNTS).groupBy(*names[:-1]).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    )
    # Ranks back to text; the list of ranked phrases has a fixed size.
    spark = docs.sparkSession
    rows = [
        pa.table({"lang": pa.repeat(lang, len(p)), "rank": pa.array(np.arange(len(p), dtype=np.int32)), "part": p})
        for lang, p in ranks.phrases.items()
    ]
    if not rows:
        return counts.select("lang", "phrase", "n")
    named = F.broadcast(staged(spark.createDataFrame(pa.concat_tables(rows))))
    last = F.element_at(F.split("last.part", " "), -1)
    coded = (
        counts.where("phrase IS NULL").alias("c")
        .join(named.alias("first"), (F.col("c.lang") == F.col("first.lang")) & (F.col("a") == F.col("first.rank")))
        .join(named.alias("last"), (F.col("c.lang") == F.col("last.lang")) & (F.col("b") == F.col("last.rank")))
    )
    return coded.select("c.lang", F.concat_ws(" ", "first.part", last).alias("phrase"), "n").unionByName(
        counts.where("phrase IS NOT NULL").select("lang", "phrase", "n")
    )


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) with l, r and score of their weakest cut.

    A cut leaves two parts that occur l and r times (``counts``: lang, phrase, n); it
    scores a * a / (l * r) in millionths, rounded down.  Equal cuts go to the first one.
    """
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size(words) - F.col("cut")).alias("rest")
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Counts under 10^14 keep every product within 38 digits.
    exact = "(1000000BD * CAST(a AS DECIMAL(14,0)) * CAST(a AS DECIMAL(14,0))) div (CAST(l AS DECIMAL(14,0)) * CAST(r AS DECIMAL(14,0)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("w")
    return cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(weakest).select(
        "lang", "phrase", "a", "w.l", "w.r", "w.score"
    )


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, share: int = 50, ranked: int = RANKED) -> DataFrame:
    """The ``top`` phrases of two and three words per language of ``docs`` (lang, text).

    Phrases occur at least ``least`` times.  Pairs are left out if a longer phrase makes up
    ``share`` percent of their occurrences.  Columns: lang, rank, phrase, a (occurrences),
    l and r (those of the two parts), n (all words of the language) and score.
    """
    every = staged(word_counts(docs))
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.where(F.col("n") >= least)
    pairs = staged(longer_phrases(docs, words, 1, least, ranked))
    triples = staged(longer_phrases(docs, pairs, 2, least, ranked))
    inside = triples.select(
        "lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "n"
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = pairs.join(inside, ["lang", "phrase"], "left").where((100 * F.coalesce("longer", F.lit(0)) < share * F.col("n")))
    phrases = own.select("lang", "phrase", F.col("n").alias("a")).unionByName(triples.select("lang", "phrase", F.col("n").alias("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored(phrases, words.unionByName(pairs)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
