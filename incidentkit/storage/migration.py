"""Moving a published report table to new columns under its own name.

A published table is a view over the Parquet files of one version, split by incident
year.  Replacing the view changes files and columns in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentkit.functions.calendar import calendar_year
from incidentkit.plans.incidents import SUMMARY_COLUMNS, incident_summaries
from incidentkit.sources import catalog

YEAR = "incident_year"


def publish_by_year(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Store ``rows`` by incident year and let ``table`` read them, whatever it read before."""
    by_year = rows.withColumn(YEAR, calendar_year())
    folder = catalog.write_version(spark, by_year, table, [YEAR])
    return catalog.publish_files(spark, table, [folder], by_year.columns)


def migrate_reports(spark: SparkSession, table: str) -> DataFrame:
    """Turn published raw reports into one row per incident with a summary of its reports.

    A stop leaves the old table; a rerun on a migrated table changes nothing.
    """
    stored = spark.table(table)
    if stored.columns != [*SUMMARY_COLUMNS, YEAR]:
        stored = publish_by_year(spark, incident_summaries(stored), table)
    return stored.select(*SUMMARY_COLUMNS)
