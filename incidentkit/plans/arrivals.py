"""What the registry knew on a day, and what has come in since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.sources.schema import INCIDENT_COLUMNS

_DETAILS = INCIDENT_COLUMNS[1:]


def nowcast_incidents(reports: DataFrame, day: dt.date) -> DataFrame:
    """Each month's incidents as known on ``day``, as estimated then, and as finally received.

    Incidents that happened lately are still being reported.  Of those old enough to
    have been reported k days late, the share that was reported exactly k days late among
    those at most k days late is the hazard of that delay.  The chance to know
    an incident of a given age is the product of (1 - hazard) over all longer delays, and
    each known incident stands for one divided by that chance.

    The reports are read once, into one row per incident day and delay, which is checkpointed.
    """
    today = F.lit(day)
    per_incident = reports.groupBy("incident_id").agg(
        F.min(F.to_date("incident_ts")).alias("date"), F.to_date(F.min("reported_at")).alias("received")
    ).where(F.col("date") <= today)
    delay = F.greatest(F.datediff("received", "date"), F.lit(0))
    age = F.datediff(today, "date")
    cells = (
        per_incident.groupBy("date", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"age": age, "known": F.when(F.col("delay") <= age, F.col("n")).otherwise(0)})
        .checkpoint()
    )
    # A known incident is at least as old as its delay.  So those of age k or more and delay k
    # or less are all known ones with such a delay, without those younger than k.
    steps = cells.where("known > 0").select(
        F.explode(F.array(
            F.struct(F.col("delay").alias("days"), F.col("known").alias("arrived"), F.lit(0).alias("aged")),
            F.struct(F.col("age").alias("days"), F.lit(0).alias("arrived"), F.col("known").alias("aged")),
        )).alias("s")
    ).groupBy("s.days").agg(F.sum("s.arrived").alias("arrived"), F.sum("s.aged").alias("aged"))
    # One row per number of days from here on, however many reports there are.
    upwards = Window.orderBy("days")
    eligible = F.sum("arrived").over(upwards) - F.sum("aged").over(upwards) + F.col("aged")
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)
    chances = (
        steps.withColumn("stays", F.when(F.col("arrived") > 0, 1 - F.col("arrived") / eligible).otherwise(1.0))
        .select(F.col("days").alias("age"), F.coalesce(F.product("stays").over(later), F.lit(1.0)).alias("chance"))
    )
    missing = F.count_if((F.col("known") > 0) & (F.col("chance") == 0)) > 0
    estimate = F.sum(F.when(F.col("known") > 0, F.try_divide(F.col("known"), F.col("chance"))).otherwise(0.0))
    return cells.join(chances, "age", "left").groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("known").alias("n_known"), F.when(~missing, estimate).alias("estimate"), F.sum("n").alias("n_final")
    )


def changes_since(reports: DataFrame, day: dt.date) -> DataFrame:
    """Incidents added or revised by reports received after ``day``.

    The current report of an incident is the one received last; the old one is the same
    among those received up to the end of ``day``.  Reports received at the same time go
    by their values.  Both come from one aggregate, so every incident is compared with
    itself without a join.
    """
    report = F.struct("reported_at", *_DETAILS)
    early = F.col("reported_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    both = reports.groupBy("incident_id").agg(F.max(report).alias("new"), F.max(F.when(early, report)).alias("old"))
    added = F.col("old").isNull()
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in _DETAILS]
    changed = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return (
        both.withColumn("changed_columns", changed).where(added | (F.size("changed_columns") > 0))
        .select(
            "incident_id", F.when(added, "added").otherwise("revised").alias("change"), "changed_columns",
            *(F.col(f"new.{c}").alias(c) for c in [*_DETAILS, "reported_at"]),
        )
    )
