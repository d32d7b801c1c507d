"""Victim counts from the people involved, and how far received ones agree with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentkit.sources.schema import VICTIM_TABLES


def victim_source() -> Column:
    """Name of the victim table that counts a participant; NULL if none does."""
    named = [
        F.when((F.col("age_group") == age) & (F.col("outcome") == outcome), F.lit(name))
        for name, (age, outcome, _, _) in VICTIM_TABLES.items()
    ]
    return F.coalesce(*named)


def derived_victims(participants: DataFrame) -> DataFrame:
    """(source, incident_id, age_group, outcome, n_victims): children and teens killed or injured.

    Every row is a person, so equal rows all count.
    """
    return (
        participants.withColumn("source", victim_source()).where("source IS NOT NULL")
        .groupBy("source", "incident_id", "age_group", "outcome").agg(F.count(F.lit(1)).alias("n_victims"))
    )


def reconcile_victims(victims: dict[str, DataFrame], participants: DataFrame) -> DataFrame:
    """Incidents for which a received victim table and the participants disagree.

    Received counts and persons are stacked and summed once per table and incident, which
    finds ids that only one side has without an outer join.
    """
    zero = F.lit(0).cast("long")
    received = [
        df.select(
            F.lit(name).alias("source"), "incident_id", F.lit(1).cast("long").alias("received_rows"),
            F.coalesce(VICTIM_TABLES[name][2], zero).alias("received"), zero.alias("derived"),
        )
        for name, df in victims.items()
    ]
    persons = participants.select(
        victim_source().alias("source"), "incident_id", zero.alias("received_rows"), zero.alias("received"),
        F.lit(1).cast("long").alias("derived"),
    ).where("source IS NOT NULL")
    return (
        reduce(DataFrame.unionByName, [*received, persons]).groupBy("source", "incident_id")
        .agg(*(F.sum(c).alias(c) for c in ("received_rows", "received", "derived")))
        .withColumn("difference", F.col("received") - F.col("derived")).where("difference <> 0")
    )
