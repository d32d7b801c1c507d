"""Days on which a city's incidents piled up most, by a scan over windows of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.functions.calendar import incident_date


def _strength(observed: Column, expected: Column, total: Column) -> Column:
    """How much better the window's own rate explains its incidents than the usual one."""
    rest = total - observed
    outside = F.when(rest > 0, rest * F.log(rest / (total - expected))).otherwise(0.0)
    return observed * F.log(observed / expected) + outside


def city_outbreaks(raw: DataFrame, max_days: int = 30) -> DataFrame:
    """Per city, the strongest window of at most ``max_days`` days with more incidents than expected.

    Expected are the city's usual share of all incidents in the window.  Incidents count
    once, as last reported.  Shrinking a window to days on which the city had incidents
    only lowers what is expected, so the strongest one begins and ends on such days:
    each day is compared with at most ``max_days`` later ones.
    """
    placed = (
        raw.groupBy("incident_id")
        .agg(F.max(F.struct("reported_at", incident_date().alias("day"), "state", "city")).alias("r"))
        .select("r.day", "r.state", "r.city").where("day IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL")
    )
    city_days = placed.groupBy("state", "city", "day").agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar day, so a single task can add them up.
    so_far = Window.orderBy("day")
    days = (
        city_days.groupBy("day").agg(F.sum("n").alias("n_all"))
        .withColumn("all_until", F.sum("n_all").over(so_far))
        .withColumn("total", F.sum("n_all").over(Window.partitionBy()))
    )
    city = Window.partitionBy("state", "city")
    in_order = city.orderBy(F.unix_date("day"))
    ends = F.collect_list(F.struct("day", "until", "all_until")).over(in_order.rangeBetween(0, max_days - 1))
    windows = (
        city_days.join(days, "day")
        .withColumn("of_city", F.sum("n").over(city)).withColumn("until", F.sum("n").over(in_order))
        .withColumn("ends", ends).withColumn("end", F.explode("ends"))
        .select(
            "state", "city", F.col("day").alias("first_day"), F.col("end.day").alias("last_day"), "total",
            (F.col("end.until") - F.col("until") + F.col("n")).alias("observed"),
            ((F.col("end.all_until") - F.col("all_until") + F.col("n_all")) * F.col("of_city") / F.col("total")).alias("expected"),
        )
        .where("observed >= 2 AND observed > expected")
        .withColumn("strength", _strength(F.col("observed"), F.col("expected"), F.col("total")))
    )
    length = F.datediff("last_day", "first_day")
    order = F.struct("strength", -length, -F.unix_date("first_day"))
    chosen = F.max_by(F.struct("first_day", "last_day", "observed", "expected", "strength"), order)
    return windows.groupBy("state", "city").agg(chosen.alias("w")).select("state", "city", "w.*")
