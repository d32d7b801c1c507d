"""Incident records completed from their other reports, the people involved and the city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.sources.schema import INCIDENT_COLUMNS

OUTCOMES = {"n_killed": "killed", "n_injured": "injured"}


def _from_reports(raw: DataFrame) -> DataFrame:
    """One row per incident id; each column has its latest value that isn't NULL or negative."""
    for count in OUTCOMES:
        raw = raw.withColumn(count, F.when(F.col(count) >= 0, F.col(count)))
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("reported_at", c)))[c].alias(c)
        for c in INCIDENT_COLUMNS if c != "incident_id"
    ]
    return raw.groupBy("incident_id").agg(*latest)


def complete_incidents(raw: DataFrame, participants: DataFrame, states: DataFrame) -> DataFrame:
    """One row per incident id with gaps filled, and the names of the columns filled.

    Later reports that lack a value don't hide an earlier one.  A count that no report
    has is taken from the people involved, if the outcome of all of them is known.  A
    missing state is taken from the city, if that name occurs in one recognised state only.
    """
    found = _from_reports(raw)
    people = participants.groupBy("incident_id").agg(
        F.bool_and(F.col("outcome").isNotNull()).alias("all_known"),
        *(F.count_if(F.col("outcome") == outcome).alias(f"people_{c}") for c, outcome in OUTCOMES.items()),
    )
    recognised = found.join(states.select(F.col("state_name").alias("state")).distinct(), "state", "left_semi")
    state_of_city = (
        recognised.where("city IS NOT NULL").groupBy("city")
        .agg(F.min("state").alias("only_state"), F.max("state").alias("last_state"))
        .where("only_state = last_state").drop("last_state")
    )
    fills = {"state": F.col("only_state")}
    fills |= {c: F.when(F.col("all_known"), F.col(f"people_{c}")) for c in OUTCOMES}
    filled = [F.when(F.col(c).isNull() & value.isNotNull(), F.lit(c)) for c, value in fills.items()]
    return found.join(people, "incident_id", "left").join(state_of_city, "city", "left").select(
        *(F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c) for c in INCIDENT_COLUMNS),
        F.array_compact(F.array(*filled)).alias("filled_columns"),
    )
