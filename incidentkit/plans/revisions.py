"""How reports of one incident changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.sources.schema import INCIDENT_COLUMNS


def revision_history(reports: DataFrame) -> DataFrame:
    """Every distinct version of each incident, in the order received.

    A version is a distinct combination of all columns but ``reported_at``; one that
    is received again keeps its first place.  Ties follow the columns' own order,
    NULL first.  ``changed_columns`` names the columns that differ from the version
    before and is empty for the first one.  Reports are reduced to versions before
    they are ordered, so copies of one incident never gather in one task.
    """
    fields = [c for c in INCIDENT_COLUMNS if c != "incident_id"]
    versions = reports.groupBy(*INCIDENT_COLUMNS).agg(F.min("reported_at").alias("first_reported_at"))
    received = Window.partitionBy("incident_id").orderBy("first_reported_at", *fields)
    numbered = versions.withColumn("version", F.row_number().over(received)).withColumn(
        "before", F.lag(F.struct(*fields)).over(received)
    )
    changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields])
    changed = F.when(F.col("version") > 1, F.array_compact(changes)).otherwise(F.array().cast("array<string>"))
    return numbered.select(
        "incident_id", "version", "first_reported_at", *fields, changed.alias("changed_columns")
    )
