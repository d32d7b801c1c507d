"""Reply trees formatted as training conversations.

Messages form trees: each names the message it answers.  ``reply_paths``
enumerates every path from a root to a leaf by iterative self-joins in which the
jumps double, so a tree of depth d takes log2(d) rounds.  ``best_branches`` ranks
the branches of each conversation by the scores of their messages, and
``formatted`` writes each chosen path as one training text.

A turn is written as ``<s>role\\ntext</s>``.  Control strings inside roles and
texts get a backslash after their first character, one more if they have some
already, so ``parsed`` restores every text exactly.  In roles, which end at a line
break, line breaks are written as ``\\n`` and backslashes are doubled.  The loss mask
lists the positions of the assistant's texts.

NULL roles and texts are empty ones.  A message whose parent is missing is a root.
Messages without a conversation id belong to no conversation and are left out.
A conversation is one output row, so its turns meet in one task.  Without messages
there are no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.llm.common import blocks
from incidentkit.session import staged

_CONTROL = r"(/?(?:s>|INST\]))"
_TO_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_IN_ROLE = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.S)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return _IN_ROLE.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of (role, text) turns, and the spans that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = "<s>" + _role_line(role) + "\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(parts), spans


def parsed(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a training text."""
    return [(_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of conversations stored turn by turn: each answers the one before it.

    Turns are ordered by number, then role and text, so repeated turns all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return conversations.select(
        "conv_id", number.alias("message"), (number - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, message, up): every message on the way from a leaf to its root.

    ``up`` is the distance from the leaf.  Raises ValueError if replies form a ring.
    """
    nodes = messages.select("conv_id", "message")
    parents = messages.select("conv_id", "message", F.col("parent").alias("above"))
    jumps = staged(parents.join(nodes.withColumnRenamed("message", "above"), ["conv_id", "above"]))
    answered = jumps.select("conv_id", F.col("above").alias("message"))
    leaves = nodes.join(answered, ["conv_id", "message"], "left_anti")
    paths = leaves.select("conv_id", F.col("message").alias("leaf"), "message", F.lit(0).alias("up"))
    step, count = 1, nodes.count()
    while not jumps.isEmpty():
        if step > count:
            raise ValueError("replies form a ring")
        further = paths.join(jumps, ["conv_id", "message"]).select(
            "conv_id", "leaf", F.col("above").alias("message"), (F.col("up") + step).alias("up")
        )
        paths = staged(paths.unionByName(further))
        onward = jumps.select("conv_id", F.col("message").alias("above"), F.col("above").alias("top"))
        jumps = staged(jumps.join(onward, ["conv_id", "above"]).select("conv_id", "message", F.col("top").alias("above")))
        step *= 2
    return paths


def best_branches(messages: DataFrame, paths: DataFrame, keep: int | None = 1) -> DataFrame:
    """(conv_id, leaf, turns) of the ``keep`` branches with the highest mean score; None keeps all.

    Ties go to the smaller leaf.
    """
    said = F.struct(-F.col("up"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    branches = (
        paths.join(messages, ["conv_id", "message"])
        .groupBy("conv_id", "leaf")
        .agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(said)).alias("turns"))
    )
    if keep is not None:
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("score").desc(), "leaf"))
        branches = branches.withColumn("rank", rank).where(F.col("rank") <= keep)
    return branches.select("conv_id", "leaf", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def formatted(branches: DataFrame) -> DataFrame:
    """(conv_id, leaf, formatted, loss_starts, loss_ends), one row per branch."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = [format_turns([tuple(t.values()) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("leaf"), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([[s for s, _ in r[1]] for r in rows], pa.list_(pa.int64())),
                 pa.array([[e for _, e in r[1]] for r in rows], pa.list_(pa.int64()))],
                ["conv_id", "leaf", "formatted", "loss_starts", "loss_ends"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in branches.schema}
    return branches.mapInArrow(
        write,
        f"conv_id {kinds['conv_id']}, leaf {kinds['leaf']}, formatted string,"
        " loss_starts array<long>, loss_ends array<long>",
    )


def format_threads(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) as one training text; see ``formatted``."""
    messages = staged(linear_replies(turns))
    return formatted(best_branches(messages, reply_paths(messages)))


def read_back(texts: DataFrame) -> DataFrame:
    """Per training text: turns, digest of all turns, and what the loss mask covers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_starts", "loss_ends"))):
                turns = parsed(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                rows.append((
                    len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text),
                ))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = texts.schema["conv_id"].dataType.simpleString()
    return texts.mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
