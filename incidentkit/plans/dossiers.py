"""One nested record per incident: its reports, the people involved and the received victim counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.sources.files import tagged_victims
from incidentkit.sources.schema import INCIDENT_COLUMNS


def incident_dossiers(raw: DataFrame, participants: DataFrame, victims: dict[str, DataFrame]) -> DataFrame:
    """One row per incident id of ``raw``.

    Repeated reports show once; all lists are sorted, so the order of rows doesn't matter.
    A victim count is NULL if its table lacks the incident.  Each source is reduced to one
    row per incident before the joins, which so share one partitioning.
    """
    report = F.struct("reported_at", *(c for c in INCIDENT_COLUMNS if c != "incident_id"))
    reports = raw.groupBy("incident_id").agg(F.sort_array(F.collect_set(report)).alias("reports"))
    people = (
        participants.groupBy("incident_id", "age_group", "outcome").agg(F.count(F.lit(1)).alias("n_people"))
        .groupBy("incident_id")
        .agg(F.sort_array(F.collect_list(F.struct("age_group", "outcome", "n_people"))).alias("people"))
    )
    count = F.coalesce("n_victims", F.lit(0).cast("long"))
    received = tagged_victims(victims).groupBy("incident_id").agg(
        *(F.sum(F.when(F.col("source") == name, count)).alias(name) for name in victims)
    )
    nobody = F.array().cast("array<struct<age_group:string,outcome:string,n_people:bigint>>")
    return reports.join(people, "incident_id", "left").join(received, "incident_id", "left").select(
        "incident_id", "reports", F.coalesce("people", nobody).alias("people"), *victims
    )
