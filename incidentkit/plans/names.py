"""Reconciling spelling variants of city names within each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentkit.functions.text import place_key, tidy_spelling
from incidentkit.plans.dimensions import resolve_state_names


def city_name_matching(states: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each city spelling as reported, with the canonical name of its group.

    Within one state (reported state values resolved to lookup names, case and
    surrounding white space tolerated), spellings that share a ``place_key``
    (same letters and words once case, diacritics, white space, separating
    punctuation and standard abbreviations are ignored) form one group.  The
    canonical name is the group's most frequent tidied spelling (white space
    collapsed and trimmed), ties going to the smallest in byte order.  Only
    exact key equality merges names: distinct places often differ by a single
    letter, so no edit-distance merging is done.

    Columns: ``state`` (resolved name; NULL for reports without a state),
    ``city`` (as reported), ``canonical_city``, ``n_incidents`` (incidents with
    this spelling), ``canonical_incidents`` (incidents of the whole group) and
    ``n_variants`` (reported spellings in the group).  NULL cities are left
    out.

    Incidents are counted per reported (state, city) first, a partial
    aggregate, so the accent folding and the windows see one row per distinct
    spelling, never per report, and a hot city costs one row.
    """
    spellings = (
        incidents.where(F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    resolved = resolve_state_names(states, spellings)
    per_spelling = resolved.groupBy("state_name", "city").agg(F.sum("n").alias("n_incidents"))
    keyed = per_spelling.withColumn("__key", place_key("city")).withColumn(
        "__tidy", tidy_spelling("city")
    )
    # All windows partition on (state, key), so one exchange serves them;
    # spellings with the same tidy form share a count and sort together.
    group = Window.partitionBy("state_name", "__key")
    tidy_group = Window.partitionBy("state_name", "__key", "__tidy")
    best_first = group.orderBy(F.desc("__tidy_n"), F.asc("__tidy")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    out = (
        keyed.withColumn("__tidy_n", F.sum("n_incidents").over(tidy_group))
        .withColumn("canonical_city", F.first("__tidy").over(best_first))
        .withColumn("canonical_incidents", F.sum("n_incidents").over(group))
        .withColumn("n_variants", F.count(F.lit(1)).over(group))
    )
    return out.select(
        F.col("state_name").alias("state"),
        "city",
        "canonical_city",
        F.col("n_incidents").cast("long").alias("n_incidents"),
        F.col("canonical_incidents").cast("long").alias("canonical_incidents"),
        F.col("n_variants").cast("long").alias("n_variants"),
    ).orderBy(F.asc_nulls_first("state"), "canonical_city", F.desc("n_incidents"), "city")
