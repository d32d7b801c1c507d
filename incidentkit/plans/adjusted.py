"""Monthly incident counts split into trend and seasonal swing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonally_adjusted_incidents(incidents: DataFrame, states: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count, trend, seasonal factor and adjusted count per state and month, and for all incidents (NULL state).

    The trend is the mean of the twelve months around a month, with half of each month at
    the two ends.  A calendar month's factor is its count relative to its trend, over all
    years that have one, scaled so that the twelve factors average 1.  What can't be
    computed is NULL.

    Incidents are counted per state and month first, so windows run over a few rows a series.
    """
    month = F.trunc(F.to_date("incident_ts"), "month").alias("month")
    counts = incidents.where(F.year("incident_ts").between(first_year, last_year)).groupBy("state", month).agg(F.count(F.lit(1)).alias("n"))
    every = counts.groupBy("month").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias("series"), "month", "n")
    names = states.select(F.col("state_name").alias("series")).where("series IS NOT NULL").distinct()
    all_months = F.sequence(F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year, 12, 1)), F.expr("INTERVAL 1 MONTH"))
    overall = states.sparkSession.createDataFrame([(None,)], "series string")
    grid = names.unionByName(overall).select("series", F.explode(all_months).alias("month")).alias("g")
    known = counts.where("state IS NOT NULL").select(F.col("state").alias("series"), "month", "n").unionByName(every).alias("k")
    same = F.col("g.series").eqNullSafe(F.col("k.series")) & (F.col("g.month") == F.col("k.month"))
    series = grid.join(known, same, "left").select("g.series", "g.month", F.coalesce("k.n", F.lit(0)).alias("n"))

    order = Window.partitionBy("series").orderBy("month")
    ends = F.lag("n", 6).over(order) + F.lead("n", 6).over(order)
    trend = (F.sum("n").over(order.rowsBetween(-5, 5)) + ends / 2) / 12
    series = series.withColumn("trend", trend)
    calendar_month = Window.partitionBy("series", F.month("month"))
    with_trend = F.when(F.col("trend").isNotNull(), F.col("n"))
    series = series.withColumn("quotient", F.try_divide(F.sum(with_trend).over(calendar_month), F.sum("trend").over(calendar_month)))
    whole = Window.partitionBy("series")
    complete = F.count("quotient").over(whole) == F.count(F.lit(1)).over(whole)
    # Every calendar month occurs once a year, so the mean over all rows is that of the twelve.
    seasonal = F.when(complete, F.try_divide(F.col("quotient"), F.avg("quotient").over(whole)))
    return series.withColumn("seasonal", seasonal).select(
        F.col("series").alias("state_name"), "month", F.col("n").alias("number_incidents"), "trend", "seasonal",
        F.try_divide(F.col("n").cast("double"), F.col("seasonal")).alias("adjusted"),
    )
