"""Time-series views of incident counts: bursts, rolling counts and alerts.

Each function takes counts already aggregated per key and day (or week), so
the windows run over one row per key and day, never over raw reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.functions.calendar import incident_date


def daily_counts(incidents: DataFrame, keys: list[str]) -> DataFrame:
    """Incidents per key columns and incident date, for rows with all keys set."""
    cond = F.col("incident_ts").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        incidents.where(cond)
        .groupBy(*keys, incident_date().alias("incident_date"))
        .agg(F.count(F.lit(1)).alias("n_day"))
    )


BURST_COLUMNS = ["state", "city", "burst_start", "burst_end", "n_incidents"]


def _in_bursts(city_days: DataFrame, gap_days: int, *more: Column) -> DataFrame:
    """One row per burst of city-days, with ``more`` aggregates of its days."""
    w = Window.partitionBy("state", "city").orderBy("incident_date")
    gap = F.datediff(F.col("incident_date"), F.lag("incident_date").over(w))
    starts = city_days.withColumn(
        "__new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "__burst", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("state", "city", "__burst").agg(
        F.min("incident_date").alias("burst_start"),
        F.max("incident_date").alias("burst_end"),
        F.sum("n_day").cast("long").alias("n_incidents"),
        *more,
    ).drop("__burst")


def city_bursts(city_days: DataFrame, gap_days: int = 7) -> DataFrame:
    """Maximal runs of dates per (state, city) with gaps of at most ``gap_days``.

    ``city_days`` holds (state, city, incident_date, n_day).
    """
    return _in_bursts(city_days, gap_days).orderBy("state", "city", "burst_start")


def single_day_bursts(city_days: DataFrame) -> DataFrame:
    """Each city-day as a burst of its own, with its days, for ``merged_bursts``."""
    day = F.struct("incident_date", "n_day")
    return city_days.select(
        "state", "city", F.col("incident_date").alias("burst_start"), F.col("incident_date").alias("burst_end"),
        F.col("n_day").alias("n_incidents"), F.array(day).alias("days"),
    )


def merged_bursts(bursts: DataFrame, gap_days: int = 7) -> DataFrame:
    """Join bursts that lie at most ``gap_days`` apart; of a day counted twice the greater count holds.

    Counts of a day only grow as reports arrive, so old and new bursts merge in any order.
    """
    days = bursts.select("state", "city", F.inline("days")).groupBy("state", "city", "incident_date")
    listed = F.sort_array(F.collect_list(F.struct("incident_date", "n_day"))).alias("days")
    return _in_bursts(days.agg(F.max("n_day").alias("n_day")), gap_days, listed)


def rolling_counts(state_days: DataFrame, days: int = 30) -> DataFrame:
    """Per state and incident day: that day's count and the last ``days`` days'."""
    day_number = F.datediff(F.col("incident_date"), F.lit("1970-01-01").cast("date"))
    w = (
        Window.partitionBy("state")
        .orderBy(day_number)
        .rangeBetween(-(days - 1), 0)
    )
    out = state_days.select(
        "state",
        "incident_date",
        F.col("n_day").cast("long").alias("n_day"),
        F.sum("n_day").over(w).cast("long").alias(f"n_{days}_days"),
    )
    return out.orderBy("state", "incident_date")


def weekly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per state and ISO week (weeks start on Monday)."""
    dated = incidents.where(F.col("incident_ts").isNotNull() & F.col("state").isNotNull())
    return dated.groupBy(
        "state", F.date_trunc("week", F.col("incident_ts")).cast("date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n_week"))


def state_week_alerts(
    state_weeks: DataFrame, min_history: int = 8, threshold_sd: float = 3.0
) -> DataFrame:
    """Weeks whose count exceeds the state's usual level.

    The usual level is the mean and sample standard deviation of all earlier
    weeks since the state's first incident; weeks without incidents count as
    0, which adds to their number but not to the sums.  A week alerts when it has at
    least ``min_history`` earlier weeks and its count exceeds the mean by more
    than ``threshold_sd`` standard deviations and by at least one incident.
    """
    w = Window.partitionBy("state").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    first_week = F.min("week_start").over(Window.partitionBy("state"))
    sums = state_weeks.select(
        "state",
        "week_start",
        F.col("n_week").cast("long").alias("n_week"),
        F.floor(F.datediff("week_start", first_week) / 7).cast("long").alias("history_weeks"),
        F.coalesce(F.sum("n_week").over(w), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("n_week") * F.col("n_week")).over(w), F.lit(0)).alias("squares"),
    )
    weeks, total = F.col("history_weeks"), F.col("total")
    variance = F.try_divide(weeks * F.col("squares") - total * total, weeks * (weeks - 1))
    scored = sums.select(
        "state",
        "week_start",
        "n_week",
        "history_weeks",
        F.try_divide(total, weeks).alias("baseline_mean"),
        F.coalesce(F.sqrt(variance), F.lit(0.0)).alias("baseline_sd"),
    )
    limit = F.col("baseline_mean") + F.greatest(
        F.lit(threshold_sd) * F.col("baseline_sd"), F.lit(1.0)
    )
    return scored.where(
        (F.col("history_weeks") >= min_history) & (F.col("n_week") > limit)
    ).orderBy("state", "week_start")
