"""Token ids of a corpus stored as ORC files.

``write_token_files`` encodes every text, appends an end id, and writes one row
per document in ascending ``doc_id`` order (NULL first; repeated ids by text).
ORC stores the ids run-length encoded, splits files into stripes that tasks read
in parallel, and keeps row indexes and a Bloom filter on ``doc_id``, so that a
lookup of some documents skips the other stripes.

Columns: doc_id, part and seq (place in the order), n_tokens, ids.

A NULL text is encoded as an empty one: the end id alone.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentkit.llm import word_ids
from incidentkit.llm.common import byte_blocks
from incidentkit.session import checkpoint_root

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 << 20),
}


def _lists(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _letters_only(tokenizer):
    """The same model without normaliser and splitter, which take most of the time.

    None unless both leave words of a to z as they are and a full stop has an id of its own.
    """
    from tokenizers.pre_tokenizers import WhitespaceSplit

    pairs = "".join(a + b for a in ascii_lowercase for b in ascii_lowercase)
    bare = type(tokenizer).from_str(tokenizer.to_str())
    bare.normalizer, bare.pre_tokenizer = None, WhitespaceSplit()
    stop = bare.encode(".", add_special_tokens=False).ids
    whole = (
        (not tokenizer.normalizer or tokenizer.normalizer.normalize_str(pairs) == pairs)
        and tokenizer.pre_tokenizer
        and tokenizer.pre_tokenizer.pre_tokenize_str(pairs) == [(pairs, (0, len(pairs)))]
        and len(stop) == 1
        and stop[0] not in bare.encode(" ".join(ascii_lowercase), add_special_tokens=False).ids
    )
    return bare if whole else None


@lru_cache(maxsize=1)
def _word_ids(path: str) -> word_ids.WordIds:
    """One store of words per worker process, kept from task to task."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    bare = _letters_only(tokenizer)

    def any_words(words: list[str]) -> pa.ListArray:
        """All words in one call; a token belongs to the word in which it begins."""
        found = tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found.offsets))
        ends = np.cumsum([len(word) + 1 for word in words])
        return _lists(np.concatenate([[0], np.searchsorted(begins, ends)]), found.ids)

    def letters(words: list[str]) -> pa.ListArray:
        """Words of a to z in one call; a full stop after each tells where its tokens end."""
        text = "".join([f"{word} . " for word in words])
        ids = np.array(bare.encode_batch_fast([f"{text}."], add_special_tokens=False)[0].ids, np.int32)
        stops = ids == ids[-1]
        return _lists(np.concatenate([[0], np.flatnonzero(stops)[:-1] - np.arange(len(words))]), ids[~stops])

    def encode(words: list[str]) -> pa.ListArray:
        if not bare:
            return any_words(words)
        simple = np.array([word.isascii() and word.isalpha() and word.islower() for word in words])
        found = [letters(list(compress(words, simple))), any_words(list(compress(words, ~simple)))]
        order = np.argsort(~simple, kind="stable")
        return pa.concat_arrays(found).take(pa.array(np.argsort(order)))

    return word_ids.WordIds(
        encode, list(word_ids.added_tokens(tokenizer)), word_ids.signs_apart(tokenizer), word_ids.ignores_case(tokenizer)
    )


def _with_end(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Every list with one more item."""
    bounds = ids.offsets.to_numpy()
    flat = np.insert(ids.values.to_numpy()[: bounds[-1]], bounds[1:], end_id).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array((bounds + np.arange(len(bounds))).astype(np.int32)), pa.array(flat))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str | None = None) -> str:
    """Encode ``docs`` (doc_id, text) into ORC files under ``path``; returns the path.

    Without a path the files go to a new folder under the shared checkpoint folder.
    """
    path = path or f"{checkpoint_root(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seq = _word_ids(tokenizer_path), 0
        for batch in byte_blocks(batches, "text"):
            ids = _with_end(words.of_texts(batch.column("text")), end_id)
            order = pa.array(np.arange(seq, seq + len(ids), dtype=np.int64))
            seq += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), order, pc.list_value_length(ids), ids],
                ["doc_id", "part", "seq", "n_tokens", "ids"],
            )

    (
        docs.select("doc_id", "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, seq long, n_tokens int, ids array<int>")
        .write.options(**ORC_OPTIONS).orc(path)
    )
    return path


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids``, only stripes that may hold them are read."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_blocks(batches, "ids"):
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            ends = np.cumsum(np.diff(ids.offsets.to_numpy())) * 4
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("seq"),
                 pa.array((ends - starts) // 4, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "seq", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.orc(path)
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.select("doc_id", "part", "seq", "ids").mapInArrow(
        checksums, f"doc_id {kind}, part int, seq long, n_tokens long, ids_crc32 long"
    )
    # Each part is one range of ids: offsets within parts, plus the totals of the parts before.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    return (
        rows.withColumn("within", within)
        .join(parts.select("part", before.alias("before")), "part")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "part", "seq")
    )
