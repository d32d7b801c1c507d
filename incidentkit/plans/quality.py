"""Data-quality findings about reports and victim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import calendar_year, delay_days, incident_date
from incidentkit.sources.schema import INCIDENT_COLUMNS


def column_null_profile(reports: DataFrame) -> DataFrame:
    """NULL counts of every column, from one pass over the table."""
    cols = reports.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"n_null_{i}")
        for i, c in enumerate(cols)
    ]
    wide = reports.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_null_{i}").alias("n_null"))
            for i, c in enumerate(cols)
        ]
    )
    long = wide.select("n_rows", F.inline(entries))
    fraction = F.when(
        F.col("n_rows") > 0, F.col("n_null").cast("double") / F.col("n_rows")
    )
    return long.select(
        "column_name",
        "n_rows",
        F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
        fraction.alias("null_fraction"),
    )


def report_latency_profile(reports: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per incident year: reports, late reports, the longest and mean delay."""
    dated = reports.where(F.col("incident_ts").isNotNull()).select(
        calendar_year().alias("year"), delay_days().alias("delay_days")
    )
    out = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum(F.when(F.col("delay_days") > late_after_days, 1).otherwise(0))
        .cast("long")
        .alias("n_late"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.avg("delay_days").cast("double").alias("mean_delay_days"),
    )
    return out.orderBy("year")


def late_reports(reports: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Reports that arrived more than ``late_after_days`` after the incident date."""
    dated = reports.where(F.col("incident_ts").isNotNull()).withColumn(
        "delay_days", delay_days()
    )
    return dated.where(F.col("delay_days") > late_after_days)


def invalid_count_reports(incidents: DataFrame) -> DataFrame:
    """Per state: incidents with a missing or a negative casualty count."""
    missing = F.col("n_killed").isNull() | F.col("n_injured").isNull()
    negative = (F.col("n_killed") < 0) | (F.col("n_injured") < 0)
    out = incidents.groupBy("state").agg(
        F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("n_missing"),
        F.sum(F.when(negative, 1).otherwise(0)).cast("long").alias("n_negative"),
        F.count(F.lit(1)).alias("n_incidents"),
    )
    return out.where((F.col("n_missing") > 0) | (F.col("n_negative") > 0)).orderBy(
        F.asc_nulls_first("state")
    )


def near_duplicate_reports(incidents: DataFrame) -> DataFrame:
    """Incident ids with several versions and the columns that differ.

    A column differs when its values are not all equal, a NULL beside a value
    counting as a difference; min/max/count keep this a cheap partial
    aggregate instead of collecting the versions of an id.
    """
    compared = [c for c in INCIDENT_COLUMNS if c != "incident_id"]
    aggs = [F.count(F.lit(1)).alias("n_versions")]
    for c in compared:
        aggs += [
            F.min(c).alias(f"__min_{c}"),
            F.max(c).alias(f"__max_{c}"),
            F.count(c).alias(f"__cnt_{c}"),
        ]
    grouped = incidents.groupBy("incident_id").agg(*aggs).where(F.col("n_versions") >= 2)
    flags = []
    for c in compared:
        differs = (F.col(f"__min_{c}") != F.col(f"__max_{c}")) | (
            (F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("n_versions"))
        )
        flags.append(F.when(differs, F.lit(c)))
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select("incident_id", "n_versions", changed.alias("changed_columns")).orderBy(
        "incident_id"
    )


def repeat_locations(incidents: DataFrame) -> DataFrame:
    """Addresses where at least two distinct incident ids happened.

    Two aggregation levels: first per (location, id), then per location, so the
    distinct count never needs a per-location set.  A NULL id is not an id: it
    adds no incident, though its dates still count.
    """
    located = incidents.where(
        F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("address").isNotNull()
    )
    per_id = located.groupBy("state", "city", "address", "incident_id").agg(
        F.min(incident_date()).alias("first_date"), F.max(incident_date()).alias("last_date")
    )
    out = per_id.groupBy("state", "city", "address").agg(
        F.count("incident_id").alias("n_incidents"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return out.where(F.col("n_incidents") >= 2).orderBy("state", "city", "address")


def orphan_victim_records(
    tagged_victims: DataFrame, reports: DataFrame, task_rows: int = 500_000
) -> DataFrame:
    """Victim rows whose incident id matches no report (rows kept as they occur).

    Ids take few bytes once compressed, so partitions merged by size would hold many
    millions of them.  Both sides are dealt out by about ``task_rows`` reports a task.
    """
    parts = reports.count() // task_rows + 1
    ids = reports.select("incident_id").repartition(parts, "incident_id").distinct()
    victims = tagged_victims.repartition(parts, "incident_id")
    return victims.join(ids, on="incident_id", how="left_anti").select(
        "source", "incident_id", "n_victims"
    )


def repeated_victim_ids(tagged_victims: DataFrame) -> DataFrame:
    """(source, incident_id) pairs with more than one victim row."""
    out = tagged_victims.groupBy("source", "incident_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("n_victims").alias("n_distinct_counts"),
        F.sum("n_victims").cast("long").alias("total_victims"),
    )
    return out.where(F.col("n_rows") > 1).orderBy("source", "incident_id")
