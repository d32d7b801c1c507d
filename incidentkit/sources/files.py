"""Reading the incident tables from Parquet files with declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentkit.sources.schema import (
    INCIDENTS_RAW_SCHEMA,
    PARTICIPANTS_SCHEMA,
    POPULATION_SCHEMA,
    STATES_SCHEMA,
    VICTIM_TABLES,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_incidents_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident reports (eight columns), one row per report received."""
    return spark.read.schema(INCIDENTS_RAW_SCHEMA).parquet(table_path(data_dir, "incidents_raw"))


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state lookup (state_id, state_name, state_abbrev)."""
    return spark.read.schema(STATES_SCHEMA).parquet(table_path(data_dir, "states"))


def read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents of each recognised state."""
    return spark.read.schema(POPULATION_SCHEMA).parquet(table_path(data_dir, "state_population"))


def read_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people involved in each incident, one row per person."""
    return spark.read.schema(PARTICIPANTS_SCHEMA).parquet(table_path(data_dir, "participants"))


def read_victim_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One victim table (incident_id and its count column)."""
    schema = VICTIM_TABLES[name][3]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_victim_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four victim tables keyed by name, in panel order."""
    return {name: read_victim_table(spark, data_dir, name) for name in VICTIM_TABLES}


def tagged_victims(victims: dict[str, DataFrame]) -> DataFrame:
    """Stack the victim tables into (source, incident_id, n_victims) rows.

    Every input row gives one output row; repeated ids and NULL counts stay.
    """
    parts = []
    for name, df in victims.items():
        count_col = VICTIM_TABLES[name][2]
        parts.append(
            df.select(
                F.lit(name).alias("source"),
                F.col("incident_id"),
                F.col(count_col).alias("n_victims"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
