"""One entry point per corpus operator, taking ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``benchmark.parquet`` (item_id, text) and ``conversations.parquet``
(conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentkit.llm import (
    bpe_trie, chat, collocations, contamination, langid, licences, mixing, near_duplicates, pitman_yor, quality, secrets, token_files,
)
from incidentkit.llm.common import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_scan(read_table(spark, data_dir, "documents"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as one training text, described from what the text gives back."""
    return chat.read_back(chat.format_threads(read_table(spark, data_dir, "conversations")))


def recognise_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licences.licence_scan(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and describe them from the files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER), END_ID
    )
    return token_files.token_index(spark, path)


def encode_by_trie(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of every document's token ids, and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = bpe_trie.decoded(bpe_trie.encoded(read_table(spark, data_dir, "documents"), path), path)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by weakly supervised rules."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = langid.predictions(docs, langid.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine documents in ten."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = pitman_yor.score_texts(docs.select("doc_id", "text", (~held_out).alias("train")))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), *scores.columns[2:])
