"""Monthly incident series per state: unusual months and short forecasts.

Both analyses start from one small frame, a state's incident count in every
month of its history (zero for months without incidents).  Incidents are
counted per reported state and month first, a two-phase aggregate, so the
only work that grows with the reports is one scan and one partial
aggregation; everything after it has one row per state and month.

The series keeps only whole months of the data: a first or last month that
the data covers only in part would look like a drop in incidents.  A
state's series runs from its first to its last month with an incident,
inside those bounds.

Both analyses use the same multiplicative model: a month's expected count is
the state's level in that year (mean incidents per month) times a seasonal
index of the calendar month (the month's count relative to its year's level,
averaged over the state's years).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.plans.dimensions import resolve_state_names
from incidentkit.session import ensure_checkpoint_dir


def _month_start(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def _complete_bounds(first_day: Column, last_day: Column) -> tuple[Column, Column]:
    """First and last month (as month starts) that lie wholly inside the data."""
    first = F.when(
        F.dayofmonth(first_day) == 1, F.trunc(first_day, "month")
    ).otherwise(F.add_months(F.trunc(first_day, "month"), 1))
    last = F.when(
        last_day == F.last_day(last_day), F.trunc(last_day, "month")
    ).otherwise(F.add_months(F.trunc(last_day, "month"), -1))
    return first, last


def state_month_counts(
    states: DataFrame, incidents: DataFrame, before: dt.date | None = None
) -> DataFrame:
    """``(state, month, n_incidents)`` with zero rows for quiet months.

    ``state`` is the lookup name the reported value loosely matches (case and
    surrounding white space ignored), else the trimmed reported value;
    incidents without a state or a timestamp are left out.  ``month`` is the
    first day of the month.  With ``before``, only months that end before it
    are kept, which holds out the rest for evaluation.
    """
    dated = incidents.where(F.col("incident_ts").isNotNull() & F.col("state").isNotNull())
    per_value = dated.groupBy("state", _month_start("incident_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.to_date("incident_ts")).alias("first_day"),
        F.max(F.to_date("incident_ts")).alias("last_day"),
    )
    resolved = resolve_state_names(states, per_value)
    # Read three times below, so these few rows are stored and the reports scanned once.
    ensure_checkpoint_dir(incidents.sparkSession)
    monthly = resolved.groupBy("state_name", "month").agg(
        F.sum("n").alias("n_incidents"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ).checkpoint()
    # The data's extent: a global aggregate with partial per-partition minima
    # and maxima, one row, joined to every state on a constant key.
    extent = monthly.agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    first_ok, last_ok = _complete_bounds(F.col("first_day"), F.col("last_day"))
    if before is not None:
        # The last month that ends before ``before``.
        last_ok = F.least(last_ok, F.add_months(F.trunc(F.lit(before), "month"), -1))
    bounds = extent.select(
        F.lit(1).alias("__one"), first_ok.alias("first_ok"), last_ok.alias("last_ok")
    )
    spans = (
        monthly.groupBy("state_name")
        .agg(F.min("month").alias("first_month"))
        .withColumn("__one", F.lit(1))
        .join(F.broadcast(bounds), on="__one")
        .select(
            "state_name",
            F.greatest("first_month", "first_ok").alias("span_start"),
            F.col("last_ok").alias("span_end"),
        )
    )
    grid = spans.where(F.col("span_start") <= F.col("span_end")).select(
        "state_name",
        F.explode(
            F.sequence("span_start", "span_end", F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    counts = monthly.select("state_name", "month", "n_incidents")
    out = grid.join(counts, on=["state_name", "month"], how="left")
    return out.select(
        F.col("state_name").alias("state"),
        "month",
        F.coalesce("n_incidents", F.lit(0)).cast("long").alias("n_incidents"),
    )


def anomalous_state_months(
    states: DataFrame,
    incidents: DataFrame,
    z_threshold: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Every state-month with its expected count and whether it is unusually high.

    The expectation for a month leaves that month out: the level is the mean
    of the state's other months in the same year, the seasonal index is the
    calendar month's average ratio to the level in the state's other years
    (1 when there is no other year).  The score is the excess over the
    expectation in Poisson standard deviations, ``(n - e) / sqrt(max(e, 1))``.
    A month is flagged when the score reaches ``z_threshold`` and it has at
    least ``min_count`` incidents.  Months whose year has no other month get
    no expectation and are not flagged.

    Columns: ``state``, ``year``, ``month`` (1-12), ``n_incidents``,
    ``expected_incidents``, ``z_score``, ``is_anomalous``.
    """
    series = state_month_counts(states, incidents).select(
        "state",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        F.col("n_incidents").cast("double").alias("n"),
        "n_incidents",
    )
    per_year = Window.partitionBy("state", "year")
    per_month = Window.partitionBy("state", "month")
    with_level = (
        series.withColumn("__r_y", F.sum("n").over(per_year))
        .withColumn("__k_y", F.count(F.lit(1)).over(per_year))
        .withColumn("__level", F.col("__r_y") / F.col("__k_y"))
        .withColumn(
            "__level_loo",
            F.when(
                F.col("__k_y") > 1, (F.col("__r_y") - F.col("n")) / (F.col("__k_y") - 1)
            ),
        )
        .withColumn("__ratio", F.when(F.col("__level") > 0, F.col("n") / F.col("__level")))
    )
    with_season = (
        with_level.withColumn("__s_m", F.sum("__ratio").over(per_month))
        .withColumn("__c_m", F.count("__ratio").over(per_month))
        .withColumn(
            "__others",
            F.col("__c_m") - F.when(F.col("__ratio").isNotNull(), 1).otherwise(0),
        )
        .withColumn(
            "__season_loo",
            F.when(
                F.col("__others") > 0,
                (F.col("__s_m") - F.coalesce("__ratio", F.lit(0.0))) / F.col("__others"),
            ).otherwise(F.lit(1.0)),
        )
    )
    expected = F.col("__level_loo") * F.col("__season_loo")
    scored = with_season.withColumn("__e", expected).withColumn(
        "__z", (F.col("n") - F.col("__e")) / F.sqrt(F.greatest(F.col("__e"), F.lit(1.0)))
    )
    flag = (
        F.col("__z").isNotNull()
        & (F.col("__z") >= F.lit(float(z_threshold)))
        & (F.col("n_incidents") >= F.lit(int(min_count)))
    )
    return scored.select(
        "state",
        "year",
        "month",
        "n_incidents",
        F.round("__e", 2).alias("expected_incidents"),
        F.round("__z", 3).alias("z_score"),
        flag.alias("is_anomalous"),
    ).orderBy("state", "year", "month")


def forecast_monthly_incidents(
    states: DataFrame,
    incidents: DataFrame,
    horizon: int = 6,
    history_months: int = 12,
    before: dt.date | None = None,
) -> DataFrame:
    """Each state's expected incidents for the ``horizon`` months after its history.

    The seasonal index of a calendar month is its average ratio to the year's
    level over the state's history (1 for calendar months the history lacks).
    The level is the deseasonalised mean of the last ``history_months``
    months: their incidents divided by the sum of their seasonal indexes.  The
    forecast for a month is the level times its seasonal index.  ``before``
    ends the history early, so the forecast can be checked against held-out
    months.

    Columns: ``state``, ``month`` (first day), ``horizon`` (1 for the month
    after the history), ``forecast_incidents``.
    """
    series = state_month_counts(states, incidents, before=before).withColumn(
        "n", F.col("n_incidents").cast("double")
    )
    per_year = Window.partitionBy("state", F.year("month"))
    ratios = series.withColumn("__level", F.avg("n").over(per_year)).withColumn(
        "__ratio", F.when(F.col("__level") > 0, F.col("n") / F.col("__level"))
    )
    season = ratios.groupBy("state", F.month("month").alias("__m")).agg(
        F.avg("__ratio").alias("__season")
    )
    latest_first = Window.partitionBy("state").orderBy(F.desc("month"))
    recent = (
        series.withColumn("__age", F.row_number().over(latest_first))
        .where(F.col("__age") <= F.lit(int(history_months)))
        .withColumn("__m", F.month("month"))
        .join(season, on=["state", "__m"], how="left")
    )
    levels = recent.groupBy("state").agg(
        F.max("month").alias("__last"),
        (F.sum("n") / F.sum(F.coalesce("__season", F.lit(1.0)))).alias("__level"),
    )
    ahead = levels.select(
        "state",
        "__level",
        F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("horizon"),
        "__last",
    ).withColumn("month", F.add_months("__last", F.col("horizon")))
    out = ahead.withColumn("__m", F.month("month")).join(
        season, on=["state", "__m"], how="left"
    )
    forecast = F.col("__level") * F.coalesce("__season", F.lit(1.0))
    return out.select(
        "state",
        "month",
        F.col("horizon").cast("int").alias("horizon"),
        F.round(F.coalesce(forecast, F.lit(0.0)), 2).alias("forecast_incidents"),
    ).orderBy("state", "month")
