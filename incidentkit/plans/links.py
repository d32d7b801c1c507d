"""Linking incident ids that probably describe the same event.

Two ids are linked when incidents of both share the calendar date, state, city
and address (all non-NULL).  Each place and date links its ids to the smallest of
them, so no pairs are emitted; groups are the connected components of these links,
however long their chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import incident_date
from incidentkit.operators.components import connected_components


def incident_link_groups(incidents: DataFrame) -> DataFrame:
    """Per distinct incident_id: group_id (smallest id of its group) and group_size."""
    place = [incident_date().alias("day"), "state", "city", "address"]
    located = incidents.select("incident_id", *place).dropna().distinct()
    keys = ["day", "state", "city", "address"]
    first = located.groupBy(*keys).agg(F.min("incident_id").alias("first"), F.count(F.lit(1)).alias("ids"))
    links = located.join(first.where("ids > 1"), keys).select(F.col("incident_id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links)
    ids = incidents.select("incident_id").distinct()
    grouped = ids.join(components, ids["incident_id"] == components["node"], "left").select(
        "incident_id", F.coalesce("component", "incident_id").alias("group_id")
    )
    sizes = components.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id", "left").select(
        "incident_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
