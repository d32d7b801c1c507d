"""The state lookup and which states the incidents do or do not name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.functions.calendar import calendar_year, in_years
from incidentkit.functions.text import loose_key, trim_unicode
from incidentkit.operators.absent import absent_members
from incidentkit.sources.schema import DEFAULT_YEARS


def build_state_dimension(states: DataFrame) -> DataFrame:
    """The lookup with ids 1..n in ascending byte order of the names.

    Stored ids are ignored and rebuilt.  The numbering window runs over the
    whole (fixed, small) dimension in one partition.
    """
    w = Window.orderBy(F.col("state_name"), F.col("state_abbrev"))
    return states.select(
        F.row_number().over(w).cast("int").alias("state_id"), "state_name", "state_abbrev"
    )


def state_names(states: DataFrame) -> DataFrame:
    """Distinct lookup names."""
    return states.select("state_name").distinct()


def states_without_incidents(
    states: DataFrame, reports: DataFrame, null_aware: bool = True
) -> DataFrame:
    """Lookup names that equal no reported state value (exact text).

    With ``null_aware`` (the default, ``NOT IN`` semantics) a single report
    with a NULL state empties the result.  Without it NULL states are ignored.
    """
    names = state_names(states)
    out = absent_members(names, "state_name", reports, "state", null_aware=null_aware)
    return out.orderBy("state_name")


def _years_frame(names: DataFrame, years: Iterable[int]) -> DataFrame:
    """Each distinct name paired with each listed year (a small grid).

    Built by exploding a literal year array, so no cross join is planned.
    """
    year_array = F.array(*[F.lit(int(y)) for y in sorted(set(years))])
    return names.select("state_name", F.explode(year_array).alias("year"))


def missing_state_pairs(
    states: DataFrame, reports: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """(year, state_name) for each listed year and name with no report that year.

    A year whose reports include a NULL state yields nothing.  Only reports of
    the listed years are read; the year filter reaches the scan as ranges.
    """
    years = list(years)
    grid = _years_frame(state_names(states), years)
    facts = reports.where(in_years(years)).select(
        calendar_year().alias("year"), F.col("state")
    )
    return absent_members(grid, "state_name", facts, "state", group_cols=["year"])


def missing_states_by_year(
    states: DataFrame, reports: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Missing names per listed year, numbered 1.. in name order per year."""
    pairs = missing_state_pairs(states, reports, years)
    w = Window.partitionBy("year").orderBy("state_name")
    out = pairs.select(
        "year", "state_name", F.row_number().over(w).cast("int").alias("rownum")
    )
    return out.orderBy("year", "rownum")


def missing_state_counts(
    spark_years: DataFrame,
    states: DataFrame,
    reports: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """How many names are missing per listed year; 0 when none is.

    ``spark_years`` is a one-column (year INT) frame of the listed years.
    """
    counts = missing_state_pairs(states, reports, years).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_missing")
    )
    out = spark_years.join(counts, on="year", how="left").select(
        "year", F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing")
    )
    return out.orderBy("year")


def lookup_state_incident_counts(states: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents per lookup name (exact match), 0 for names with none."""
    counts = (
        incidents.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("number_incidents"))
    )
    names = state_names(states)
    out = names.join(counts, names.state_name == counts.state, "left").select(
        "state_name",
        F.coalesce(F.col("number_incidents"), F.lit(0)).cast("long").alias("number_incidents"),
    )
    return out.orderBy("number_incidents", "state_name")


def _loose_name_map(states: DataFrame) -> DataFrame:
    """Loose key (trimmed, case-folded) -> one lookup name."""
    return (
        state_names(states)
        .groupBy(loose_key("state_name").alias("__key"))
        .agg(F.min("state_name").alias("matched_name"))
    )


def resolve_state_names(states: DataFrame, frame: DataFrame, col: str = "state") -> DataFrame:
    """Add ``state_name``: the lookup name ``col`` loosely matches, else the
    reported value with its surrounding white space trimmed (NULL stays NULL).

    Meant for aggregated frames (one row per reported value and group), where
    the join with the small name map is cheap and broadcast by size.
    """
    keyed = frame.withColumn("__key", loose_key(col))
    out = keyed.join(_loose_name_map(states), on="__key", how="left")
    return out.withColumn(
        "state_name", F.coalesce(F.col("matched_name"), trim_unicode(col))
    ).drop("__key", "matched_name")


def unknown_state_values(states: DataFrame, incidents: DataFrame) -> DataFrame:
    """Reported state values outside the lookup, with their tolerant match."""
    counts = (
        incidents.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("number_incidents"))
    )
    names = state_names(states)
    unknown = counts.join(names, counts.state == names.state_name, "left_anti")
    keyed = unknown.withColumn("__key", loose_key("state"))
    out = keyed.join(_loose_name_map(states), on="__key", how="left")
    return out.select("state", "number_incidents", "matched_name").orderBy("state")


def normalized_state_counts(states: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents per lookup name, tolerating case and surrounding white space.

    Reported values are counted first (a partial aggregate), then mapped to a
    name; values that map to no name and NULL states form the NULL row.
    """
    counts = incidents.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    mapped = counts.withColumn("__key", loose_key("state")).join(
        _loose_name_map(states), on="__key", how="left"
    )
    per_name = mapped.groupBy(F.col("matched_name").alias("state_name")).agg(
        F.sum("n").alias("number_incidents")
    )
    null_row = states.sparkSession.range(1).select(F.lit(None).cast("string").alias("state_name"))
    all_names = state_names(states).unionByName(null_row)
    out = all_names.join(
        per_name, all_names.state_name.eqNullSafe(per_name.state_name), "left"
    ).select(
        all_names.state_name,
        F.coalesce(per_name.number_incidents, F.lit(0)).cast("long").alias("number_incidents"),
    )
    return out.orderBy(F.asc_nulls_last("state_name"))
