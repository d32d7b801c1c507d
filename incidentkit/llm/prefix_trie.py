"""What conversations share from their start on, as a trie with totals of every subtree.

A node stands for a distinct sequence of first turns (role, text); its members are
the conversations that begin with it.  A model that keeps its state at shared
nodes reads their text once instead of once per member, so each node saves
(members - 1) times its last turn's words.

1. Turns are numbered through a sort that may cut a conversation anywhere, so a
   very long one is spread over tasks.  A prefix is known by the exclusive or of the
   128-bit hashes of its numbered turns, which can be summed up in pieces as well.
2. Subtree totals come from parallel tree contraction.  Each round rakes the leaves
   into their parents, then compresses chains: nodes with one child left, none
   next to another, are taken out, and what they hold moves to the edge below.
   Long chains halve with each round, so a deep trie takes few rounds.
3. The nodes taken out of chains get their totals back in reverse order of rounds.

NULL roles and texts are empty ones.  Turns are ordered by ``turn``, NULL first, then
by role and text.  Rows without a conversation id belong to no conversation and are
left out.  Repeated rows are turns of their own.  Without conversations there are no
nodes.  Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.llm.common import words_of
from incidentkit.session import staged

_TURN_ORDER = ["conv_id", "turn", "role", "text"]
_KEY = ["depth", "key_a", "key_b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position from 1, role, text, key_a, key_b) of each turn.

    The keys tell apart all sequences of turns up to and including this one.
    """
    empty = F.lit("")
    cut = staged(
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartitionByRange(*_TURN_ORDER)
        .sortWithinPartitions(*_TURN_ORDER)
        .select("conv_id", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    )
    # Each part of the sort holds a run of a conversation: place the runs, then the turns in them.
    runs = cut.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part")
    runs = runs.select("conv_id", "part", "first", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    placed = cut.join(runs, ["conv_id", "part"]).withColumn("position", F.col("before") + F.col("row") - F.col("first") + 1)
    hashed = placed.select(
        "conv_id", "part", "position", "role", "text",
        F.xxhash64("position", "role", "text").alias("hash_a"), F.xxhash64("text", "role", "position", F.lit("b")).alias("hash_b"),
    )
    whole = hashed.groupBy("conv_id", "part").agg(F.bit_xor("hash_a").alias("run_a"), F.bit_xor("hash_b").alias("run_b"))
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(f"run_{x}").over(before), F.lit(0)).alias(f"before_{x}") for x in "ab")
    )
    within = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.join(whole, ["conv_id", "part"]).select(
        "conv_id", "position", "role", "text", "hash_a", "hash_b",
        *(F.col(f"before_{x}").bitwiseXOR(F.bit_xor(f"hash_{x}").over(within)).alias(f"key_{x}") for x in "ab"),
    )


def _ends(members: DataFrame) -> DataFrame:
    """(depth, key_a, key_b, ends_sha256): digest of the conversations that end at a node.

    Ids are sorted across tasks and written out in pieces; only the digest itself, which
    has to run through them in order, takes one piece after the other.
    """
    last = members.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("last")).select("last.*", "conv_id")
    pieces = (
        last.repartitionByRange(*_KEY, "conv_id").withColumn("part", F.spark_partition_id())
        .groupBy(*_KEY, "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array([k], pa.int64()) for k in key), pa.array([digest.hexdigest()])], names)

        for batch in batches:
            done: list[pa.RecordBatch] = []
            for *own, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        done.append(row())
                    key, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if key is not None:
            yield row()

    names = [*_KEY, "ends_sha256"]
    return (
        pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "part").select(*_KEY, "ids")
        .mapInArrow(digests, "depth long, key_a long, key_b long, ends_sha256 string")
    )


def _rank(depth: Column) -> Column:
    """Which of the neighbours in a chain goes first: those at odd depths, then at odd multiples of 2, and so on."""
    return F.struct(depth.bitwiseAND(-depth), depth)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): the sums of ``values`` over the subtree of each node, itself included.

    ``nodes`` has node and parent (long; NULL at a root), depth (from 0 at a root), n_children, and ``values``.
    """
    up = [f"up_{v}" for v in values]  # what the nodes taken out above a node add to its parent's total
    active = nodes.select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"), "n_children", *values,
        *(F.lit(0).cast("long").alias(u) for u in up),
    )
    rounds: list[DataFrame] = []
    while True:
        leaves = active.where("n_children = 0")
        raked = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"), *(F.sum(F.col(v) + F.col(u)).alias(f"more_{v}") for v, u in zip(values, up))
        )
        nothing = F.lit(0)
        inner = active.where("n_children > 0").join(raked, "node", "left").withColumns(
            {"n_children": F.col("n_children") - F.coalesce("gone", nothing)}
            | {v: F.col(v) + F.coalesce(f"more_{v}", nothing) for v in values}
        ).select(*active.columns)
        only = inner.groupBy(F.col("parent").alias("node")).agg(F.max(F.struct("node", "depth", *up)).alias("child"))
        rank = _rank(F.col("depth"))
        in_chain = (
            (F.col("n_children") == 1) & F.col("parent").isNotNull() & (rank < _rank(F.col("child.depth")))
            & ((F.col("parent_depth") == 0) | (rank < _rank(F.col("parent_depth"))))
        )
        inner = inner.join(only, "node", "left").withColumn("taken", F.coalesce(in_chain, F.lit(False)))
        state = staged(inner.unionByName(leaves.withColumn("taken", F.lit(False)).withColumn("leaf", F.lit(True)), allowMissingColumns=True))
        rounds.append(state)
        left = state.where("leaf IS NULL AND NOT taken")
        if left.isEmpty():
            break
        moved = state.where("taken").select(
            F.col("child.node").alias("node"), F.col("parent").alias("new_parent"), F.col("parent_depth").alias("new_depth"),
            *((F.col(v) + F.col(u)).alias(f"more_{v}") for v, u in zip(values, up)),
        )
        active = left.join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth",
            F.coalesce("new_depth", "parent_depth").alias("parent_depth"), "n_children", *values,
            *((F.col(u) + F.coalesce(f"more_{v}", nothing)).alias(u) for v, u in zip(values, up)),
        )
    totals = None
    for state in reversed(rounds):
        known = state.where("leaf").select("node", *values)
        if totals is not None:
            below = totals.select(F.col("node").alias("below"), *(F.col(v).alias(f"below_{v}") for v in values))
            back = state.where("taken").join(below, F.col("child.node") == F.col("below")).select(
                "node", *((F.col(v) + F.col(f"child.{u}") + F.col(f"below_{v}")).alias(v) for v, u in zip(values, up))
            )
            known = known.unionByName(staged(back)).unionByName(totals)
        totals = known
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names conversations that may have no turns.  Columns:
    conv_id (the smallest member) and depth, which name the node together,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (summed over the subtree) and ends_sha256.
    """
    zero = F.lit(0).cast("long")
    numbered = numbered_turns(turns)
    inside = numbered.select(
        "conv_id", F.col("position").cast("long").alias("depth"), "key_a", "key_b",
        *(F.col(f"key_{x}").bitwiseXOR(F.col(f"hash_{x}")).alias(f"parent_{x}") for x in "ab"),
        F.size(words_of(F.col("text"))).alias("words"),
    )
    inside = staged(inside)
    ids = inside.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    roots = ids.distinct().select("conv_id", *(zero.alias(c) for c in _KEY))
    members = inside.unionByName(roots, allowMissingColumns=True)
    found = staged(
        members.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"),
            F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        ).withColumn("node", F.monotonically_increasing_id())
    )
    children = found.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    found = found.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", zero))
    above = found.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    found = staged(found.join(above, ["depth", "parent_a", "parent_b"], "left"))
    totals = subtree_totals(
        found.select(
            "node", "parent", "depth", "n_children", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.coalesce("words", zero)).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        found.join(totals, "node").join(_ends(members), _KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
        )
    )
