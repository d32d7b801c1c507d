"""Incidents and casualties in relation to residents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import in_years

_MEASURES = {"number_incidents": "incidents", "total_killed": "killed", "total_injured": "injured"}


def state_casualty_rates(incidents: DataFrame, population: DataFrame, years: Iterable[int]) -> DataFrame:
    """Incidents, killed and injured per 100,000 residents, for every populated state and listed year.

    ``population`` has state_name and population.  States match exactly; a state without
    incidents in a year has zeros, and one without residents no rates.  Incidents are
    summed per state and year before they meet the population.
    """
    years = sorted({int(y) for y in years})
    summed = incidents.where(in_years(years) & F.col("state").isNotNull()).groupBy(
        F.col("state").alias("state_name"), F.year("incident_ts").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("number_incidents"),
        *(F.sum(F.coalesce(c, F.lit(0))).alias(f"total_{c[2:]}") for c in ("n_killed", "n_injured")),
    )
    grid = population.select("state_name", F.explode(F.array(*map(F.lit, years))).alias("year"), "population")
    residents = F.when(F.col("population") > 0, F.col("population"))
    return grid.join(summed, ["state_name", "year"], "left").na.fill(0, list(_MEASURES)).select(
        "state_name", "year", "population", *_MEASURES,
        *((F.col(total) * 100_000.0 / residents).alias(f"{name}_per_100k") for total, name in _MEASURES.items()),
    )
