"""From raw documents to token files for training, stage by stage.

``run(spark, data_dir)`` filters ``documents.parquet`` by language, drops near
duplicates and documents that quote the benchmark, mixes the sources to their
target weights, and stores the rest as token ids.  Each stage works on what the
one before it kept, written as Parquet in the shared checkpoint folder, so a lost
executor or a stopped run never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from incidentkit.llm import contamination, jobs, langid, mixing, near_duplicates, token_files
from incidentkit.llm.common import read_table
from incidentkit.session import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents mostly in one of the languages that the labelled ones are in."""
    return langid.with_known_language(docs, langid.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark."""
    return contamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target weight."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the texts as token ids; returns where each document lies in the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    return token_files.token_index(spark, token_files.write_token_files(docs, tokenizer, jobs.END_ID))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", free_of_benchmark),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
