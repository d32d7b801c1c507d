"""Near-duplicate documents by circulant MinHash with exact verification.

1. A text's set is its distinct five-word shingles, hashed to 64 bits.  Texts
   with equal sets form one class, so exact copies cost one row from here on.
2. Signatures come from two permutations: the first spreads the shingles over a
   fixed universe, the second is shifted by one place for each coordinate.  The
   shifted values of a shingle lie next to each other, so a signature is the
   minimum over short slices of one array.
3. Bands of coordinates put classes into buckets.  At the default 40 bands of 5,
   a pair at the threshold of 0.75 meets in at least one with probability 0.99998.
4. Buckets are searched by pivots.  At first each class is compared with one pivot,
   the class in any of its buckets that shares most buckets with others, which joins
   most groups of copies at once.  Then each round compares the members of a bucket
   that aren't linked yet with a few pivots, links what passes on the full sets, and
   drops the pivots and the buckets that are one component by then.  No bucket is ever gathered in one task or compared pair by pair.
5. What is left after these rounds are mostly texts that share a common passage
   but aren't similar.  They are compared by their rarest shingles: of two similar
   sets, the smaller one's first seventh and the larger one's first quarter, in order
   of rarity, have a shingle in common.  So no link is lost, and a common passage
   alone no longer brings texts together.

NULL, empty and blank texts have no shingles and are linked with nothing; texts
of fewer than five words have one shingle, the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentkit.llm.common import blocks
from incidentkit.operators.components import connected_components
from incidentkit.session import staged

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 5
UNIVERSE_BITS = 20
#: Pivots of a bucket in each round.
PIVOTS = (1, 4)

_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, for texts up to 2**bits bytes."""
    inverse = pow(_BASE, -1, 1 << 64)
    made = []
    for factor in (_BASE, inverse):
        steps = np.full(1 << bits, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    return made[0], made[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A-Z count as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(line == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    power, inverse = _powers(max(17, int(len(line) - 1).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum((line.astype(np.uint64) + np.uint64(1)) * power[: len(line)])])
    last = min(size, len(words)) - 1
    first = starts[: len(starts) - last]
    return np.unique(_mixed((total[ends[last:]] - total[first]) * inverse[first]))


@lru_cache(maxsize=1)
def _shifts(coordinates: int, bits: int) -> np.ndarray:
    """Row p holds the second permutation at p, p + 1, ...: one value for each coordinate."""
    order = np.random.default_rng(7).permutation(1 << bits).astype(np.int32)
    ring = np.concatenate([order, order[:coordinates]])
    return np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * BAND_ROWS, bits: int = UNIVERSE_BITS) -> np.ndarray:
    """Circulant MinHash of a set that isn't empty."""
    places = (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)
    shifts = _shifts(coordinates, bits)
    blocks = [shifts[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
    return np.min(blocks, axis=0)


def band_keys(signed: np.ndarray, bands: int = BANDS) -> np.ndarray:
    rows = signed.astype(np.uint64).reshape(bands, -1)
    keys = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        keys = _mixed(keys * np.uint64(_BASE) + column + np.uint64(1))
    return keys.view(np.int64)


def _class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, row, n_shingles, set_id, bands) per row; set_id and bands are NULL without shingles.

    ``row`` stands for the id and the text.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sizes, ids, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                ids.append(_class_of(shingles) if len(shingles) else None)
                bands.append(band_keys(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "row", "n_shingles", "set_id", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _row_key().alias("row"), F.col("text").cast("binary").alias("text")).mapInArrow(
        fingerprint, f"doc_id {kind}, row long, n_shingles long, set_id long, bands array<long>"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of the classes in ``wanted`` (set_id, doc_id of one member)."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_class_of(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "shingles"],
            )

    texts = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).alias("d")
        .join(wanted.select("doc_id").distinct().alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")), "left_semi")
    )
    sets = texts.select("text").mapInArrow(full, "set_id long, shingles array<long>")
    return sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", common.alias("common"), (F.size("sa") + F.size("sb")).alias("sizes")).where(
        100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))
    ).select("a", "b")


def _pairs_by_rare_shingles(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that may be similar, by their rarest shingles."""
    left = buckets.select("set_id", "n_shingles", "component").dropDuplicates(["set_id"])
    listed = staged(sets.join(left.select("set_id"), "set_id", "left_semi").select("set_id", F.explode("shingles").alias("key")))
    spread = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = listed.join(spread, "key").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("s"))
    # Shingles that no other class has are the rarest; they take the first places.
    alone = F.col("n_shingles") - F.size("s")
    rows = staged(
        left.join(shared, "set_id").select(*left.columns, alone.alias("alone"), F.posexplode("s").alias("at", "x"))
        .select(*left.columns, F.col("x.key").alias("key"), (F.col("alone") + F.col("at")).alias("place"))
        .where(F.col("place") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100))
    )
    n = F.col("x.n_shingles")
    smaller = (n < F.col("y.n_shingles")) | ((n == F.col("y.n_shingles")) & (F.col("x.set_id") < F.col("y.set_id")))
    first = rows.where(F.col("place") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * 2 * percent / (100 + percent)))
    # Nothing before the first shingle in common is shared, which bounds what can still be.
    most = F.least(n - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return first.alias("x").join(
        rows.alias("y"),
        (F.col("x.key") == F.col("y.key")) & smaller & (100 * n >= percent * F.col("y.n_shingles"))
        & ((100 + percent) * most >= percent * (n + F.col("y.n_shingles")))
        & (F.col("x.component") != F.col("y.component")),
    ).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _undecided(buckets: DataFrame, rows: int) -> DataFrame:
    """The buckets that still hold more than one component."""
    several = buckets.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return staged(buckets.join(several.select("key"), "key", "left_semi"), rows)


def _extended(components: DataFrame, found: DataFrame) -> DataFrame:
    """The components after further links were found."""
    links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found)
    return connected_components(links, components.count() + found.count())


def similar_classes(docs: DataFrame, classes: DataFrame, most: int, percent: int = 75) -> DataFrame:
    """(node, component) over set_ids of ``classes`` (set_id, doc_id, n_shingles, bands), at ``most`` so many."""
    spark = docs.sparkSession
    keyed = classes.select("set_id", "doc_id", "n_shingles", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = staged(keyed.join(shared, "key"), BANDS * most)
    rows = buckets.count()
    sets = staged(_full_sets(docs, buckets.select("set_id", "doc_id").distinct()))
    company = buckets.groupBy("set_id").agg(F.sum("members").alias("company"))
    buckets = staged(
        buckets.select("key", "set_id", "n_shingles").join(company, "set_id").withColumn("component", F.col("set_id")),
        rows,
    )
    components = spark.createDataFrame([], "node long, component long")
    for turn, width in enumerate(PIVOTS):
        slot = F.pmod(F.hash("set_id", F.lit(turn)), F.lit(width))
        pivots = staged(
            buckets.groupBy("key", slot.alias("slot"))
            .agg(F.max(F.struct("company", "set_id", "n_shingles", "component")).alias("p"))
            .select("key", "p"),
            rows,
        )
        least, most = F.least("d.n_shingles", "p.n_shingles"), F.greatest("d.n_shingles", "p.n_shingles")
        met = buckets.alias("d").join(pivots, "key").where(
            (F.col("d.component") != F.col("p.component")) & (100 * least >= percent * most)
        )
        if turn == 0:
            met = met.groupBy("set_id").agg(F.max("p").alias("p"))
        pairs = met.select(F.least("set_id", "p.set_id").alias("a"), F.greatest("set_id", "p.set_id").alias("b")).distinct()
        found = staged(_verified(pairs, sets, percent), rows)
        if not found.isEmpty():
            components = staged(_extended(components, found), rows)
        if turn > 0:  # by now each pivot has met its whole bucket
            buckets = buckets.join(pivots.select("key", F.col("p.set_id").alias("set_id")), ["key", "set_id"], "left_anti")
        rest = staged(
            buckets.drop("component").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")),
            rows,
        )
        buckets = _undecided(rest, rows)
    if not buckets.isEmpty():
        found = staged(_verified(_pairs_by_rare_shingles(buckets, sets, percent), sets, percent), rows)
        if not found.isEmpty():
            components = _extended(components, found)
    return components


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, row, n_shingles, group, component_id) per row.

    ``group`` is the same for all rows that are linked, whether or not they have ids.
    """
    rows = staged(fingerprints(docs))
    count = rows.count()
    classes = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    members = staged(
        rows.join(classes, "set_id", "left")
        .select("doc_id", "row", "set_id", "n_shingles", "first_id", F.when(is_first, F.col("bands")).alias("bands")),
        count,
    )
    firsts = members.where("bands IS NOT NULL").dropDuplicates(["set_id"])
    components = similar_classes(docs, firsts.select("set_id", "doc_id", "n_shingles", "bands"), count, percent)
    groups = components.withColumnRenamed("node", "set_id").join(firsts.select("set_id", "first_id"), "set_id")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = staged(groups.join(smallest, "component").select("set_id", "component", "linked_id"), count)
    return members.join(linked, "set_id", "left").select(
        "doc_id", "row", "n_shingles",
        F.coalesce("component", "set_id", "row").alias("group"),
        F.coalesce("linked_id", "first_id", "doc_id").alias("component_id"),
    )


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest doc_id linked with it), kept.

    Links join texts whose sets have at least ``percent`` % of their union in common.
    A row without doc_id is kept only if nothing with an id is linked with it.
    """
    component = F.col("component_id")
    return _grouped(docs, percent).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Rows without an id come after the others.  Texts that aren't linked all stay, also if
    they share an id or have none; of rows with equal id and text one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = staged(_grouped(docs, percent).groupBy("group").agg(first).select("first.row"))
    # Joined and reduced by the same key, so the texts are shuffled once.
    keyed = docs.select(F.struct("*").alias("whole"), _row_key().alias("row"))
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("whole.*")
