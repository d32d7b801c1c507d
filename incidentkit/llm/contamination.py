"""Benchmark passages in a corpus, found through a positional inverted index.

A window is ten consecutive words of a benchmark item (a shorter item is one
window).  The index stores where words occur: (document, word, position).

1. Count how often each benchmark word occurs in the corpus.
2. Index the positions of the rarest words of each window: two, and one more for each
   word that may be wrong, where words that the corpus lacks are the rarest.  Each
   position minus the word's offset in its item is where that item would begin in the
   document; only beginnings on which two lists agree are followed.  Wrong words can
   spoil all lists but two, so no match is lost.
3. For documents with such a candidate, index the remaining words and intersect
   the lists at the adjusted offsets.  Runs of matching words that fill a window
   are exact phrases; windows with at least ``near`` of ten words in place are
   proximity matches, and so are exact phrases of any length.

Only built-in functions are used.  Words are compared with A-Z as a-z.  NULL and
empty texts have no words.  Equal rows are one document to the index and each
gets the result; a NULL item id is an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.session import staged

WINDOW = 10
NEAR = 8
#: Letters, digits and everything beyond ASCII make up words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _plain(word: Column) -> Column:
    """A-Z as a-z and nothing else changed; ``lower`` does that for ASCII words and is faster."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _postings(docs: DataFrame) -> DataFrame:
    """(doc, word, pos) for every word; ``doc`` stands for the id and the text."""
    placed = docs.select("doc", F.posexplode(_words(F.col("text"))).alias("pos", "raw"))
    return placed.select("doc", "pos", _plain(F.col("raw")).alias("word"))


def _item_words(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    words = _words(F.col("text"))
    listed = items.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", F.size(words).alias("length"), F.posexplode(words).alias("offset", "raw")
    )
    return staged(listed.withColumn("word", _plain(F.col("raw"))).drop("raw"))


def _rarest(items: DataFrame, counts: DataFrame, near: int) -> DataFrame:
    """(item, offset, word, agree) of the rarest words of each window that can match at all.

    ``agree``: how many of them have to agree on where the item begins.
    """
    size = F.least(F.lit(WINDOW), F.col("length"))
    first = F.greatest(F.lit(0), F.col("offset") - WINDOW + 1)
    last = F.least(F.col("offset"), F.col("length") - size)
    wrong = F.greatest(F.lit(0), F.col("size") - near)
    windows = (
        items.join(counts, "word", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("size", size)
        .withColumn("start", F.explode(F.sequence(first, last)))
        .groupBy("item", "start", "size")
        .agg(F.count_if(F.col("n") > 0).alias("present"), F.sort_array(F.collect_list(F.struct("n", "offset", "word"))).alias("words"))
        .where(F.col("present") >= F.col("size") - wrong)
        .select("item", F.least("size", F.lit(2)).alias("agree"), F.explode(F.slice("words", F.lit(1), wrong + 2)).alias("w"))
    )
    return staged(windows.where("w.n > 0").select("item", "agree", "w.offset", "w.word").distinct())


def phrase_matches(docs: DataFrame, benchmark: DataFrame, near: int = NEAR) -> DataFrame:
    """(doc, item_id, pos, hit, near) for words of ``docs`` (doc, text) at their place in an item.

    ``hit``: inside an exact phrase; ``near``: inside a proximity match.
    """
    items = _item_words(benchmark)
    vocabulary = staged(items.select("word").distinct())
    counts = staged(_postings(docs).join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    anchors = _rarest(items, counts, near)
    rare = staged(_postings(docs).join(anchors.select("word").distinct(), "word"))
    begins = staged(
        rare.join(anchors, "word")
        .groupBy("doc", "item", (F.col("pos") - F.col("offset")).alias("begin"))
        .agg(F.collect_set("offset").alias("offsets"), F.min("agree").alias("agree"))
        .where(F.size("offsets") >= F.col("agree"))
        .select("doc", "item", "begin", F.explode("offsets").alias("offset"))
    )
    # The words to expect around each anchor, by document and position.
    around = F.explode(F.sequence(F.col("offset") - WINDOW + 1, F.col("offset") + WINDOW - 1))
    expected = (
        begins.select("doc", "item", "begin", around.alias("offset")).distinct()
        .join(items, ["item", "offset"])
        .select("doc", "item", "item_id", "length", "begin", "offset", "word", (F.col("begin") + F.col("offset")).alias("pos"))
    )
    inside = docs.join(begins.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    found = expected.join(_postings(inside), ["doc", "pos", "word"])

    size = F.least(F.lit(WINDOW), F.col("length"))
    line = Window.partitionBy("doc", "item", "begin").orderBy("offset")
    in_place = F.count(F.lit(1)).over(line.rangeBetween(1 - WINDOW, 0))
    onward = line.rangeBetween(0, WINDOW - 1)
    return (
        found.withColumn("in_place", in_place)
        .withColumn("hit", F.max(F.col("in_place") >= size).over(onward))
        .withColumn("near", F.max(F.col("in_place") >= F.least(size, F.lit(near))).over(onward))
        .select("doc", "item_id", "pos", "hit", "near")
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark phrases, and the items they come from."""
    keyed = _keyed(docs)
    matches = phrase_matches(keyed.select("doc", "text"), benchmark)
    hits = matches.groupBy("doc").agg(
        F.count_distinct(F.when(F.col("hit"), F.col("pos"))).alias("n_hit"),
        F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("item_id")))).alias("items"),
        F.sort_array(F.collect_set(F.when(F.col("near"), F.col("item_id")))).alias("near_items"),
    )
    none = F.array().cast("array<string>")
    return (
        keyed.select("doc_id", "doc", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
        .join(staged(hits), "doc", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size(F.coalesce("items", none)), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", F.coalesce("items", none)), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("near_items", none).alias("near_items"),
        )
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark occurs."""
    keyed = _keyed(docs)
    bad = staged(phrase_matches(keyed.select("doc", "text"), benchmark, near=WINDOW).where("hit").select("doc").distinct())
    return docs.join(bad, F.xxhash64(docs["doc_id"], docs["text"]) == bad["doc"], "left_anti")
