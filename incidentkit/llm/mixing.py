"""Mixing sources to target weights by capped water-filling.

A mix has a size in words and a weight for each source.  Every source asks for
its weighted share, but no source is repeated more than ``max_epochs`` times:
what the clamped sources can't take is shared again among the rest by weight,
until no source is above its cap.

``mixing_plan`` works on per-source totals and returns one row per source;
``with_copies`` then decides for each document by its own hash, so a rerun or a
recomputed task takes the same documents.  Each document is taken
``floor(target / source size)`` times, and a seeded part of the source once more.
That part is every document below a cut in hash order, plus one document chosen
to close the gap that is left, so the words taken come close to the target.

NULL texts and empty texts have size 0.  The NULL source is a source like any
other.  Repeated rows share their hash, so they are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.llm.common import words_of
from incidentkit.session import staged

_PLACES = 1 << 40
_PER_BUCKET = 1 << 28


def _place(doc_id: Column, seed: int) -> Column:
    """Seeded position of a document in its source, 0 up to 2**40."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(_PLACES))


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights of ``cycle``."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, cycle))[rank % len(cycle)].cast("double"))


def water_fill(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight); targets add up to all sizes.

    Sorted by the level at which a source reaches its cap, the clamped sources
    are a prefix.  The level that the others reach after clamping the first k
    rises while clamping is due and falls after it, so the largest one is the
    level at which redistribution ends.
    """
    cap = F.col("source_size") * max_epochs
    before = (
        Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("weight")))
        .drop("_cap", "_level")
    )


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row (doc_id, source, size, place) per document, stored without the texts."""
    return staged(
        docs.select(
            "doc_id",
            "source",
            F.size(words_of(F.col("text"))).cast("long").alias("size"),
            _place(F.col("doc_id"), seed).alias("place"),
        )
    )


def mixing_plan(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """One row per source: its size and target, whole repetitions, and the hash cut.

    ``cut`` is the last place taken once more and ``closing`` the place of the
    document that closes the gap (NULL where there is none).
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(cycled_weights(per_source), max_epochs)
    whole = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(max_epochs))
    targets = staged(
        targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int")).withColumn(
            "extra",
            F.when(F.col("whole") < max_epochs, F.col("target") - F.col("whole") * F.col("source_size")).otherwise(0.0),
        )
    )

    # Find the cut in two steps, so that no task orders a whole source.
    bucket = F.floor(F.col("place") / _PER_BUCKET)
    per_bucket = sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket")
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    edges = (
        per_bucket.withColumn("until", F.sum("words").over(upto))
        .alias("d").join(targets.alias("t"), same_source)
        .where((F.col("until") > F.col("extra")) & (F.col("until") - F.col("words") <= F.col("extra")))
        .groupBy("d.source")
        .agg(F.min("bucket").alias("bucket"), F.min_by(F.col("extra") - F.col("until") + F.col("words"), "bucket").alias("room"))
    )
    ordered = Window.partitionBy("source").orderBy("place")
    inside = (
        sizes.withColumn("bucket", bucket).alias("d")
        .join(edges.alias("t"), same_source & (F.col("d.bucket") == F.col("t.bucket")))
        .groupBy("d.source", "place", "t.bucket", "room")
        .agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(ordered))
        .groupBy("source")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("until") <= F.col("room"), F.col("place"))), F.min("bucket") * _PER_BUCKET - 1
            ).alias("cut"),
            (F.min("room") - F.coalesce(F.max(F.when(F.col("until") <= F.col("room"), F.col("until"))), F.lit(0))).alias("gap"),
        )
    )
    cuts = staged(inside)
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        sizes.alias("d").join(cuts.alias("t"), same_source)
        .where((F.col("place") > F.col("cut")) & (miss < F.col("gap")))
        .groupBy("d.source")
        .agg(F.min_by("place", F.struct(miss, "place")).alias("closing"))
    )
    found = cuts.alias("d").join(closing.alias("t"), same_source, "left").select("d.source", "cut", "closing")
    return staged(
        targets.alias("d").join(found.alias("t"), same_source, "left")
        .select("d.source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"), "closing")
    )


def with_copies(rows: DataFrame, plan: DataFrame, place: Column) -> DataFrame:
    """``rows`` with ``copies``, ``source_size`` and ``target``; ``place`` as in the plan."""
    once_more = (place <= F.col("_p.cut")) | F.coalesce(place == F.col("_p.closing"), F.lit(False))
    return (
        rows.alias("_d").join(plan.alias("_p"), F.col("_d.source").eqNullSafe(F.col("_p.source")))
        .select("_d.*", "_p.source_size", "_p.target", (F.col("_p.whole") + once_more.cast("int")).alias("copies"))
    )


def mixed_sizes(docs: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes."""
    sizes = document_sizes(docs, seed)
    plan = mixing_plan(sizes, max_epochs)
    return with_copies(sizes, plan, F.col("place")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mixed_documents(docs: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each repeated as often as it is taken."""
    plan = mixing_plan(document_sizes(docs, seed), max_epochs)
    keys = docs.select(F.struct("*").alias("row"), "source", _place(F.col("doc_id"), seed).alias("place"))
    return (
        with_copies(keys, plan, F.col("place"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
