"""State-by-year figures as they stood after each month's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.functions.calendar import calendar_year
from incidentkit.sources.schema import INCIDENT_COLUMNS

_SUMS = ["total_incidents", "total_killed", "total_injured"]


def panel_vintages(raw: DataFrame) -> DataFrame:
    """Incidents, killed and injured per state and year at the end of each month with reports.

    An incident counts with its latest report of the time.  Each report that is the last
    of its month adds its figures then and takes them back in the month when a newer one
    replaces it.  The figures of a month are the running sums of these changes, so
    no incident is repeated for every month that it stands unchanged.
    """
    fields = [c for c in INCIDENT_COLUMNS if c != "incident_id"]
    month_end = F.last_day(F.to_date("reported_at"))
    received = raw.where("reported_at IS NOT NULL").withColumn("vintage", month_end)
    last_of_month = (
        received.groupBy("incident_id", "vintage").agg(F.max(F.struct("reported_at", *fields)).alias("r"))
        .withColumn("replaced", F.lead("vintage").over(Window.partitionBy("incident_id").orderBy("vintage")))
    )
    zero = F.lit(0).cast("long")
    figures = [F.lit(1).cast("long"), F.coalesce("r.n_killed", zero), F.coalesce("r.n_injured", zero)]
    changes = F.array(
        F.struct("vintage", *(f.alias(name) for f, name in zip(figures, _SUMS))),
        F.struct(F.col("replaced").alias("vintage"), *((-f).alias(name) for f, name in zip(figures, _SUMS))),
    )
    monthly = (
        last_of_month.select(F.col("r.state").alias("state"), calendar_year("r.incident_ts").alias("year"), F.inline(changes))
        .where("vintage IS NOT NULL")
        .groupBy("vintage", "state", "year").agg(*(F.sum(c).alias(c) for c in _SUMS))
    )
    # From here on there is one row per month, state and year.
    cell = Window.partitionBy("state", "year").orderBy("vintage")
    end = F.lead("vintage").over(cell)
    stands = monthly.select(
        "vintage", "state", "year", *(F.sum(c).over(cell).alias(c) for c in _SUMS), end.alias("until")
    ).where("total_incidents > 0")
    months = received.select("vintage").distinct()
    last = F.coalesce(F.add_months("until", -1), months.select(F.max("vintage")).scalar())
    every = F.sequence(F.trunc("vintage", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return (
        stands.withColumn("vintage", F.explode(every)).withColumn("vintage", F.last_day("vintage"))
        .join(months, "vintage", "left_semi").select("vintage", "state", "year", *_SUMS)
    )
