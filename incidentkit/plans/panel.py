"""The state-by-year casualty panel.

Summary rows follow the chained left join of incidents to the four victim
tables, where repeated victim ids multiply joined rows.  The multiplication is
applied arithmetically from per-incident victim statistics (see
``operators.fanout``), so one pre-aggregated victim frame is joined 1:1 to the
incidents instead of four row-multiplying joins.  Zero rows fill the listed
years' empty lookup cells; they are added, never joined, so states outside the
lookup, unlisted years and NULL sums stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import calendar_year, in_years
from incidentkit.operators.fanout import (
    join_side_stats,
    multiplicity,
    side_stats,
    side_sum_over_join,
)
from incidentkit.operators.absent import absent_members
from incidentkit.plans.dimensions import _years_frame, missing_state_pairs, state_names
from incidentkit.sources.files import tagged_victims
from incidentkit.sources.schema import (
    DEFAULT_STATE,
    DEFAULT_YEARS,
    PANEL_COLUMNS,
    PANEL_MEASURES,
    VICTIM_MEASURES,
    VICTIM_TABLES,
)

SOURCES = list(VICTIM_TABLES)


def victim_stats(victims: dict[str, DataFrame]) -> DataFrame:
    """Per incident_id: matching rows and count sums of each victim table."""
    return side_stats(tagged_victims(victims), SOURCES)


def _incident_frame(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "incident_id", "state", calendar_year().alias("year"), "n_killed", "n_injured"
    )


def state_year_summary(incidents: DataFrame, victims: dict[str, DataFrame]) -> DataFrame:
    """One count and six sums per observed (state, year), with join fan-out."""
    joined = join_side_stats(_incident_frame(incidents), victim_stats(victims), SOURCES)
    rows = multiplicity(SOURCES)
    aggs = [
        F.sum(rows).cast("long").alias("total_incidents"),
        F.sum(F.col("n_killed") * rows).cast("long").alias("total_killed"),
        F.sum(F.col("n_injured") * rows).cast("long").alias("total_injured"),
    ]
    for source in SOURCES:
        measure = f"total_{VICTIM_MEASURES[source]}"
        aggs.append(F.sum(side_sum_over_join(source, SOURCES)).cast("long").alias(measure))
    return joined.groupBy("state", "year").agg(*aggs).select(*PANEL_COLUMNS)


def state_year_summary_preaggregated(
    incidents: DataFrame, victims: dict[str, DataFrame]
) -> DataFrame:
    """As the summary, but each victim table counts once per incident."""
    joined = join_side_stats(_incident_frame(incidents), victim_stats(victims), SOURCES)
    aggs = [
        F.count(F.lit(1)).cast("long").alias("total_incidents"),
        F.sum("n_killed").cast("long").alias("total_killed"),
        F.sum("n_injured").cast("long").alias("total_injured"),
    ]
    for source in SOURCES:
        measure = f"total_{VICTIM_MEASURES[source]}"
        aggs.append(F.sum(F.col(f"s_{source}")).cast("long").alias(measure))
    return joined.groupBy("state", "year").agg(*aggs).select(*PANEL_COLUMNS)


def zero_fill_rows(
    states: DataFrame, reports: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """One all-zero panel row per listed year and lookup name with no report."""
    pairs = missing_state_pairs(states, reports, years)
    zeros = [F.lit(0).cast("long").alias(m) for m in PANEL_MEASURES]
    return pairs.select(F.col("state_name").alias("state"), F.col("year").cast("int"), *zeros)


def zero_rows_for_summary(
    summary: DataFrame, states: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Zero rows for the lookup cells of listed years that ``summary`` lacks.

    The summary has a group for every (state, year) that some report names, so
    its keys answer the presence test; a NULL state group blocks its year.
    """
    years = list(years)
    grid = _years_frame(state_names(states), years)
    observed = summary.where(F.col("year").isin(years)).select("year", "state")
    missing = absent_members(grid, "state_name", observed, "state", group_cols=["year"])
    zeros = [F.lit(0).cast("long").alias(m) for m in PANEL_MEASURES]
    return missing.select(F.col("state_name").alias("state"), F.col("year").cast("int"), *zeros)


def state_year_panel(
    incidents: DataFrame,
    states: DataFrame,
    victims: dict[str, DataFrame],
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Summary rows plus zero rows for the empty lookup cells of listed years."""
    return with_zero_rows(state_year_summary(incidents, victims), states, years)


def with_zero_rows(
    summary: DataFrame, states: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """``summary`` plus its zero rows; store the summary first, as it is read twice."""
    return summary.unionByName(zero_rows_for_summary(summary, states, years))


MONTH_PANEL_COLUMNS = ["state", "month"] + PANEL_MEASURES


def state_month_panel(
    incidents: DataFrame,
    states: DataFrame,
    victims: dict[str, DataFrame],
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """The panel at state by calendar-month grain over the listed years.

    ``month`` is the first day of the month.  Incidents of the listed years
    (the year filter reaches the scan as timestamp ranges) are grouped by
    reported state, compared exactly, and month; each victim table is summed
    once per incident, so repeated victim ids do not inflate totals.  Every
    non-NULL lookup name gets an all-zero row for each listed month in which
    no incident names it; states outside the lookup and the NULL state keep
    only their observed rows.  The month grid is exploded from a literal
    array, and both sides of the gap test are one row per state and month.
    """
    years = sorted(set(int(y) for y in years))
    facts = incidents.where(in_years(years)).select(
        "incident_id",
        "state",
        F.trunc(F.to_date("incident_ts"), "month").alias("month"),
        "n_killed",
        "n_injured",
    )
    joined = join_side_stats(facts, victim_stats(victims), SOURCES)
    aggs = [
        F.count(F.lit(1)).cast("long").alias("total_incidents"),
        F.sum("n_killed").cast("long").alias("total_killed"),
        F.sum("n_injured").cast("long").alias("total_injured"),
    ]
    for source in SOURCES:
        aggs.append(F.sum(f"s_{source}").cast("long").alias(f"total_{VICTIM_MEASURES[source]}"))
    observed = joined.groupBy("state", "month").agg(*aggs)
    months = F.array(*[F.lit(dt.date(y, m, 1)) for y in years for m in range(1, 13)])
    grid = (
        state_names(states)
        .where(F.col("state_name").isNotNull())
        .select(F.col("state_name").alias("state"), F.explode(months).alias("month"))
    )
    missing = grid.join(observed.select("state", "month"), on=["state", "month"], how="left_anti")
    zeros = missing.select(
        "state", "month", *[F.lit(0).cast("long").alias(m) for m in PANEL_MEASURES]
    )
    return observed.select(*MONTH_PANEL_COLUMNS).unionByName(zeros)


CITY_MEASURES = ["total_incidents", "total_killed", "total_injured"]


def city_year_panel(
    incidents: DataFrame, state: str = DEFAULT_STATE, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Incidents, killed and injured per city and listed year within one state.

    The state is matched exactly and the listed years as timestamp ranges,
    so both filters reach the scan.  Every non-NULL city that the state's
    incidents name in the listed years gets an all-zero row for each listed
    year without an incident there; a NULL city keeps only its observed rows.
    Counts are grouped per city and year first (a partial aggregate absorbs a
    busy city), and the zero grid is built from those few rows.
    """
    years = sorted(set(int(y) for y in years))
    facts = incidents.where((F.col("state") == F.lit(state)) & in_years(years))
    observed = facts.groupBy("city", calendar_year().alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("total_incidents"),
        F.sum("n_killed").cast("long").alias("total_killed"),
        F.sum("n_injured").cast("long").alias("total_injured"),
    )
    year_array = F.array(*[F.lit(y) for y in years])
    grid = (
        observed.where(F.col("city").isNotNull())
        .select("city")
        .distinct()
        .select("city", F.explode(year_array).alias("year"))
    )
    missing = grid.join(observed.select("city", "year"), on=["city", "year"], how="left_anti")
    zeros = missing.select(
        "city",
        "year",
        *[F.lit(0).cast("long").alias(m) for m in CITY_MEASURES],
    )
    return (
        observed.unionByName(zeros)
        .select(F.lit(state).alias("state"), "city", F.col("year").cast("int"), *CITY_MEASURES)
        .orderBy(F.asc_nulls_first("city"), "year")
    )


def panel_fanout_check(incidents: DataFrame, victims: dict[str, DataFrame]) -> DataFrame:
    """Per year: incidents, rows after the chained left join, and the excess."""
    joined = join_side_stats(_incident_frame(incidents), victim_stats(victims), SOURCES)
    out = joined.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("n_incidents"),
        F.sum(multiplicity(SOURCES)).cast("long").alias("n_joined"),
    )
    out = out.withColumn("n_extra", F.col("n_joined") - F.col("n_incidents"))
    return out.orderBy(F.asc_nulls_first("year"))


def dense_state_year_grid(
    summary: DataFrame, states: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Every lookup name x listed year with the summary's measures, 0 if absent."""
    grid = _years_frame(state_names(states), years)
    joined = grid.join(
        summary,
        (grid.state_name == summary.state) & (grid.year == summary.year),
        "left",
    )
    measures = [F.coalesce(summary[m], F.lit(0)).cast("long").alias(m) for m in PANEL_MEASURES]
    out = joined.select(grid.state_name.alias("state"), grid.year.cast("int").alias("year"), *measures)
    return out.orderBy("state", "year")


def state_year_pivot(panel: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per panel state with one incident-count column per listed year."""
    years = sorted(set(int(y) for y in years))
    pivoted = panel.groupBy("state").pivot("year", years).agg(F.sum("total_incidents"))
    cols = [F.col(f"`{y}`").cast("long").alias(f"incidents_{y}") for y in years]
    return pivoted.select("state", *cols).orderBy(F.asc_nulls_first("state"))


def panel_year_totals(panel: DataFrame) -> DataFrame:
    """Measure totals per year plus a grand-total row (is_total true)."""
    sums = [F.sum(m).cast("long").alias(m) for m in PANEL_MEASURES]
    out = panel.rollup("year").agg(F.grouping("year").alias("__g"), *sums)
    out = out.select(
        "year", (F.col("__g") == 1).alias("is_total"), *PANEL_MEASURES
    )
    return out.orderBy("is_total", F.asc_nulls_first("year"))


def panel_with_state_codes(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Panel rows with the lookup id and code of their state (NULL if none)."""
    lookup = states.select("state_id", "state_name", "state_abbrev")
    joined = panel.join(lookup, panel.state == lookup.state_name, "left")
    return joined.select(*[panel[c] for c in PANEL_COLUMNS], "state_id", "state_abbrev")


def victim_share_by_state(incidents: DataFrame, victims: dict[str, DataFrame]) -> DataFrame:
    """Share of people shot who were children or teens, per state."""
    stats = victim_stats(victims)
    youth = sum((F.col(f"s_{s}") for s in SOURCES), F.lit(0))
    per_id = stats.select("incident_id", youth.cast("long").alias("youth"))
    joined = incidents.select("incident_id", "state", "n_killed", "n_injured").join(
        per_id, on="incident_id", how="left"
    )
    out = joined.groupBy("state").agg(
        F.sum(
            F.coalesce(F.col("n_killed"), F.lit(0)) + F.coalesce(F.col("n_injured"), F.lit(0))
        ).cast("long").alias("total_shot"),
        F.sum(F.coalesce(F.col("youth"), F.lit(0))).cast("long").alias("youth_victims"),
    )
    share = F.when(
        F.col("total_shot") != 0, F.col("youth_victims").cast("double") / F.col("total_shot")
    )
    return out.withColumn("youth_share", share).orderBy(F.asc_nulls_first("state"))


def victim_totals_by_year(incidents: DataFrame, victims: dict[str, DataFrame]) -> DataFrame:
    """Child and teen casualties beside all casualties, per incident year.

    Rolls up the pre-aggregated summary (each victim table summed once per
    incident, so repeated victim ids do not inflate totals) from state-year
    rows to years; a NULL year (incidents without a timestamp) is its own
    row.  ``youth_killed_share`` and ``youth_injured_share`` relate the child
    and teen sums to the incidents' own killed and injured totals, NULL when
    that total is 0 or unknown; victim tables and incident counts come from
    different sources, so a share can exceed 1.
    """
    summary = state_year_summary_preaggregated(incidents, victims)
    sums = ["total_incidents", "total_killed", "total_injured"]
    renamed = {
        "total_ck": "children_killed",
        "total_ci": "children_injured",
        "total_tk": "teens_killed",
        "total_ti": "teens_injured",
    }
    out = summary.groupBy("year").agg(
        *[F.sum(c).cast("long").alias(c) for c in sums],
        *[F.sum(c).cast("long").alias(name) for c, name in renamed.items()],
    )

    def share(part: F.Column, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, part.cast("double") / F.col(whole))

    return out.select(
        "year",
        *sums,
        *renamed.values(),
        share(F.col("children_killed") + F.col("teens_killed"), "total_killed").alias(
            "youth_killed_share"
        ),
        share(F.col("children_injured") + F.col("teens_injured"), "total_injured").alias(
            "youth_injured_share"
        ),
    ).orderBy(F.asc_nulls_first("year"))


def incidents_with_youth_victims(
    incidents: DataFrame, victims: dict[str, DataFrame]
) -> DataFrame:
    """Incidents with a positive child or teen victim sum, with the four sums."""
    stats = victim_stats(victims)
    positive = None
    for s in SOURCES:
        cond = F.col(f"s_{s}") > 0
        positive = cond if positive is None else (positive | cond)
    sums = stats.where(positive).select(
        "incident_id", *[F.col(f"s_{s}").alias(s) for s in SOURCES]
    )
    joined = incidents.select("incident_id", "incident_ts", "state", "city").join(
        sums, on="incident_id", how="inner"
    )
    return joined.select("incident_id", "incident_ts", "state", "city", *SOURCES)
