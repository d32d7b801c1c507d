"""Whether a state's incidents follow the seasons."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import in_years
from incidentkit.functions.statistics import chi_square_tail


def seasonality_test(incidents: DataFrame, years: Iterable[int]) -> DataFrame:
    """Chi-square test of each state's incidents per calendar month against an even spread.

    An even spread gives every covered day of a year the same share of the state's
    incidents in that year, so long months and years covered in part count for what
    they are.  Days count as covered from the first to the last incident of any state.
    Incidents without a state only help to find these.

    The reports are reduced to counts per state and month first; all that follows has
    at most one row for each of these.
    """
    years = sorted(set(years))
    counts = incidents.where(in_years(years)).groupBy(
        "state", F.year("incident_ts").alias("year"), F.month("incident_ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.min(F.to_date("incident_ts")).alias("first"), F.max(F.to_date("incident_ts")).alias("last"))
    days = (
        counts.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first IS NOT NULL")
        .select(F.explode(F.sequence("first", "last")).alias("day"))
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(F.count(F.lit(1)).alias("days"))
        .where(F.col("year").isin(years))
    )
    known = counts.where("state IS NOT NULL")
    year_days = days.groupBy("year").agg(F.sum("days").alias("year_days"))
    expected = (
        known.groupBy("state", "year").agg(F.sum("n").alias("n"))
        .join(F.broadcast(days), "year").join(F.broadcast(year_days), "year")  # at most twelve rows a year
        .groupBy("state", "month").agg(F.sum(F.col("n") * F.col("days") / F.col("year_days")).alias("expected"))
    )
    observed = known.groupBy("state", "month").agg(F.sum("n").alias("observed"))
    gap = F.coalesce("observed", F.lit(0)) - F.col("expected")
    return (
        expected.join(observed, ["state", "month"], "left").groupBy("state").agg(
            F.sum("observed").alias("number_incidents"),
            F.sum(gap * gap / F.col("expected")).alias("chi_square"),
            (F.count(F.lit(1)) - 1).cast("int").alias("degrees_of_freedom"),
        ).withColumn("p_value", chi_square_tail(F.col("chi_square"), F.col("degrees_of_freedom")))
    )
