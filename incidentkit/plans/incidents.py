"""Cleaning raw reports into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import incident_date
from incidentkit.operators.distinct import distinct_rows
from incidentkit.sources.schema import INCIDENT_COLUMNS


def dedup_incidents(raw: DataFrame) -> DataFrame:
    """Incidents: one row per distinct combination of the seven incident columns.

    ``reported_at`` is ignored and dropped; NULLs compare equal; nothing is
    trimmed or case-folded, so revisions of an incident (a changed count, a
    differently spelled address) all stay and ``incident_id`` may repeat.
    """
    return distinct_rows(raw, INCIDENT_COLUMNS)


SUMMARY_COLUMNS = [
    "incident_id", "incident_ts", "incident_date", "state", "city", "address", "n_killed", "n_injured",
    "n_reports", "first_reported_at", "last_reported_at",
]


def incident_summaries(raw: DataFrame) -> DataFrame:
    """Incidents as in ``dedup_incidents``, each with its date and a summary of its reports."""
    return (
        raw.groupBy(*INCIDENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
        .withColumn("incident_date", incident_date())
        .select(*SUMMARY_COLUMNS)
    )
