"""Profiles of incidents: listings, counts, shares, means and rankings.

Each function takes the incidents (the deduplicated reports) unless noted.
Sorted results end with their key columns, so ties have a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.functions.arithmetic import exact_mean, percentage
from incidentkit.functions.calendar import (
    calendar_month,
    calendar_year,
    incident_date,
    iso_weekday,
)
from incidentkit.operators.ranking import top_k_per_group
from incidentkit.sources.schema import DEFAULT_STATE


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("number_incidents")


def incident_listing(incidents: DataFrame) -> DataFrame:
    """Every incident with its date and casualty counts, by date then state."""
    out = incidents.select(
        "incident_id",
        incident_date().alias("incident_date"),
        "state",
        "city",
        "n_killed",
        "n_injured",
    )
    return out.orderBy(
        F.asc_nulls_first("incident_date"),
        F.asc_nulls_first("state"),
        F.asc_nulls_first("incident_id"),
        F.asc_nulls_first("city"),
        F.asc_nulls_first("n_killed"),
        F.asc_nulls_first("n_injured"),
    )


def date_span(reports: DataFrame) -> DataFrame:
    """First and last incident date; one row, NULLs when no date exists."""
    d = incident_date()
    return reports.agg(F.min(d).alias("starting_time"), F.max(d).alias("ending_time"))


def incidents_by_year(incidents: DataFrame) -> DataFrame:
    """Incidents per calendar year, smallest count first."""
    out = incidents.groupBy(calendar_year().alias("year")).agg(_count())
    return out.select("number_incidents", "year").orderBy(
        F.asc("number_incidents"), F.asc_nulls_first("year")
    )


def incidents_by_state(incidents: DataFrame) -> DataFrame:
    """Incidents per state value as reported, largest count first."""
    out = incidents.groupBy("state").agg(_count())
    return out.select("number_incidents", "state").orderBy(
        F.desc("number_incidents"), F.asc_nulls_first("state")
    )


def incidents_by_month(incidents: DataFrame) -> DataFrame:
    """Incidents per month number, all years pooled, largest count first."""
    out = incidents.groupBy(calendar_month().alias("month")).agg(_count())
    return out.select("number_incidents", "month").orderBy(
        F.desc("number_incidents"), F.asc_nulls_first("month")
    )


def incidents_by_year_month(incidents: DataFrame) -> DataFrame:
    """Incidents per calendar year and month, in time order."""
    out = incidents.groupBy(
        calendar_year().alias("year"), calendar_month().alias("month")
    ).agg(_count())
    return out.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def incidents_by_weekday(incidents: DataFrame) -> DataFrame:
    """Incidents per ISO day of week (1 Monday .. 7 Sunday), largest first."""
    out = incidents.groupBy(iso_weekday().alias("weekday")).agg(_count())
    return out.orderBy(F.desc("number_incidents"), F.asc_nulls_first("weekday"))


def _city_counts_with_share(incidents: DataFrame) -> DataFrame:
    """Per (state, city): count, state total and exact percentage.

    The state total is a window over the already aggregated (state, city)
    rows, so the window only sees one row per city.
    """
    counts = incidents.groupBy("state", "city").agg(_count())
    total = F.sum("number_incidents").over(Window.partitionBy("state"))
    return counts.withColumn("state_total_incidents", total).withColumn(
        "state_incident_percentage",
        percentage(F.col("number_incidents"), F.col("state_total_incidents")),
    )


def city_share_window(incidents: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """For one state: each city's count, share and the state total."""
    one_state = incidents.where(F.col("state") == F.lit(state))
    out = _city_counts_with_share(one_state)
    return out.select(
        "city", "number_incidents", "state_incident_percentage", "state_total_incidents"
    ).orderBy(F.desc("number_incidents"), F.asc_nulls_first("city"))


def state_counts(incidents: DataFrame) -> DataFrame:
    """Staging rows: one per state value with its incident count."""
    return incidents.groupBy("state").agg(_count())


def city_share_staged(
    incidents: DataFrame, staged_counts: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """City shares for one state, with the total read from staged state counts."""
    one_state = incidents.where(F.col("state") == F.lit(state))
    cities = one_state.groupBy("city").agg(_count())
    total = staged_counts.where(F.col("state") == F.lit(state)).select(
        F.col("number_incidents").alias("state_total_incidents")
    )
    joined = cities.join(total, on=F.lit(True), how="inner")
    out = joined.withColumn(
        "state_incident_percentage",
        percentage(F.col("number_incidents"), F.col("state_total_incidents")),
    )
    return out.select(
        "city", "number_incidents", "state_incident_percentage", "state_total_incidents"
    ).orderBy(F.desc("number_incidents"), F.asc_nulls_first("city"))


def city_share_all_states(incidents: DataFrame) -> DataFrame:
    """Every (state, city) count and its share of the state's incidents."""
    out = _city_counts_with_share(incidents)
    return out.select(
        "state",
        "city",
        "number_incidents",
        "state_incident_percentage",
        "state_total_incidents",
    ).orderBy(
        F.asc_nulls_first("state"), F.desc("number_incidents"), F.asc_nulls_first("city")
    )


def avg_casualties(incidents: DataFrame) -> DataFrame:
    """Exact mean killed and injured per state and year, to two places."""
    out = incidents.groupBy(calendar_year().alias("year"), "state").agg(
        exact_mean("n_killed").alias("avg_killed"),
        exact_mean("n_injured").alias("avg_injured"),
    )
    return out.orderBy(
        F.desc_nulls_last("avg_killed"), F.asc_nulls_first("year"), F.asc_nulls_first("state")
    )


def casualty_totals_by_state(incidents: DataFrame) -> DataFrame:
    """Incidents, killed, injured and casualties per state, most casualties first."""
    out = incidents.groupBy("state").agg(
        _count(),
        F.sum("n_killed").alias("total_killed"),
        F.sum("n_injured").alias("total_injured"),
    )
    out = out.withColumn(
        "total_casualties",
        F.coalesce(F.col("total_killed"), F.lit(0)) + F.coalesce(F.col("total_injured"), F.lit(0)),
    )
    return out.orderBy(F.desc("total_casualties"), F.asc_nulls_first("state"))


def state_share_by_year(incidents: DataFrame) -> DataFrame:
    """Each state's count and share of all incidents in the same year."""
    counts = incidents.groupBy(calendar_year().alias("year"), "state").agg(_count())
    total = F.sum("number_incidents").over(Window.partitionBy("year"))
    out = counts.withColumn("year_total_incidents", total).withColumn(
        "year_share_percentage",
        percentage(F.col("number_incidents"), F.col("year_total_incidents")),
    )
    return out.orderBy(
        F.asc_nulls_first("year"), F.desc("number_incidents"), F.asc_nulls_first("state")
    )


def state_year_change(incidents: DataFrame) -> DataFrame:
    """Per state and year: count, the previous year's count and the change.

    The previous year's count comes from a one-year range frame, so a gap
    year gives 0 instead of the last non-empty year's count.
    """
    dated = incidents.where(F.col("state").isNotNull() & F.col("incident_ts").isNotNull())
    counts = dated.groupBy("state", calendar_year().alias("year")).agg(_count())
    w = Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    out = counts.withColumn(
        "previous_incidents", F.coalesce(F.sum("number_incidents").over(w), F.lit(0)).cast("long")
    ).withColumn("change", F.col("number_incidents") - F.col("previous_incidents"))
    return out.orderBy("state", "year")


def top_cities_by_state(incidents: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with most incidents per state, ranked 1..k."""
    counts = incidents.groupBy("state", "city").agg(_count())
    top = top_k_per_group(
        counts,
        ["state"],
        [F.desc("number_incidents"), F.asc_nulls_first("city")],
        k,
        "city_rank",
    )
    return top.select("state", "city_rank", "city", "number_incidents").orderBy(
        F.asc_nulls_first("state"), "city_rank"
    )


def deadliest_incidents(incidents: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` incidents with the most people killed, ranked 1..k.

    A distributed top-k: each task keeps its best ``k`` rows and only those are
    merged, so the ranking window sees ``k`` rows.
    """
    order = [
        F.desc("n_killed"),
        F.desc_nulls_last("n_injured"),
        F.asc_nulls_first("incident_id"),
        F.asc_nulls_first("incident_ts"),
        F.asc_nulls_first("state"),
        F.asc_nulls_first("city"),
        F.asc_nulls_first("address"),
    ]
    top = incidents.where(F.col("n_killed").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("incident_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "incident_rank",
        "incident_id",
        "incident_ts",
        "state",
        "city",
        "address",
        "n_killed",
        "n_injured",
    ).orderBy("incident_rank")


def casualty_histogram(incidents: DataFrame) -> DataFrame:
    """Incidents per total number of people shot (killed plus injured)."""
    both = incidents.where(F.col("n_killed").isNotNull() & F.col("n_injured").isNotNull())
    out = both.groupBy((F.col("n_killed") + F.col("n_injured")).alias("total_shot")).agg(_count())
    return out.orderBy("total_shot")


def leading_state_by_year(incidents: DataFrame) -> DataFrame:
    """Per year, the state or states with the most incidents (ties kept)."""
    counts = (
        incidents.where(F.col("state").isNotNull())
        .groupBy(calendar_year().alias("year"), "state")
        .agg(_count())
    )
    top = F.max("number_incidents").over(Window.partitionBy("year"))
    out = counts.withColumn("__top", top).where(F.col("number_incidents") == F.col("__top"))
    return out.select("year", "state", "number_incidents").orderBy(
        F.asc_nulls_first("year"), "state"
    )


def cumulative_incidents_by_state(incidents: DataFrame) -> DataFrame:
    """Per state and month: count and running total through that month."""
    dated = incidents.where(F.col("incident_ts").isNotNull())
    counts = dated.groupBy(
        "state", calendar_year().alias("year"), calendar_month().alias("month")
    ).agg(_count())
    w = (
        Window.partitionBy("state")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = counts.withColumn("cumulative_incidents", F.sum("number_incidents").over(w))
    return out.orderBy(F.asc_nulls_first("state"), "year", "month")


def state_date_range(incidents: DataFrame) -> DataFrame:
    """Per state: first and last date, active years and incident count."""
    dated = incidents.where(F.col("incident_ts").isNotNull())
    out = dated.groupBy("state").agg(
        F.min(incident_date()).alias("first_date"),
        F.max(incident_date()).alias("last_date"),
        F.countDistinct(calendar_year()).alias("n_years"),
        _count(),
    )
    return out.orderBy(F.asc_nulls_first("state"))


def incidents_by_state_and_month(incidents: DataFrame) -> DataFrame:
    """Per state and month number (years pooled): count and share of the state."""
    counts = incidents.groupBy("state", calendar_month().alias("month")).agg(_count())
    total = F.sum("number_incidents").over(Window.partitionBy("state"))
    out = counts.withColumn(
        "state_share_percentage", percentage(F.col("number_incidents"), total)
    )
    return out.orderBy(F.asc_nulls_first("state"), F.asc_nulls_first("month"))
