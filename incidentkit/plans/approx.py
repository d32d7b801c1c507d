"""Sketch-based estimates and sampling.

The estimates use mergeable sketches (DataSketches HyperLogLog and
Greenwald-Khanna quantile summaries) that Spark aggregates partially in every
task, so skewed groups are summarised before the shuffle and only one small
sketch per group and task crosses the network.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.functions.calendar import calendar_year
from incidentkit.sources.schema import INCIDENT_COLUMNS


def _distinct_estimate(col: str, lg_k: int) -> F.Column:
    """Aggregate: HyperLogLog estimate of distinct non-NULL values.

    The sketch keeps ``2 ** lg_k`` buckets, a relative standard error of about
    ``1.04 / sqrt(2 ** lg_k)`` (0.8% at 14, 0.4% at 16); small sets are
    counted exactly.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
    return F.coalesce(estimate, F.lit(0)).cast("long")


def approx_distinct_cities_by_state(reports: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL cities per state value; repeated reports change nothing."""
    out = reports.groupBy("state").agg(_distinct_estimate("city", lg_k).alias("n_cities_estimate"))
    return out.orderBy(F.asc_nulls_first("state"))


def approx_distinct_incidents_by_year(reports: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct incident ids per incident year."""
    out = reports.groupBy(calendar_year().alias("year")).agg(
        _distinct_estimate("incident_id", lg_k).alias("n_ids_estimate")
    )
    return out.orderBy(F.asc_nulls_first("year"))


def approx_casualty_quantiles_by_state(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: exact incident count and approximate median and p90 of people shot.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    shot = incidents.where(
        F.col("n_killed").isNotNull() & F.col("n_injured").isNotNull()
    ).select("state", (F.col("n_killed") + F.col("n_injured")).alias("shot"))
    out = shot.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.percentile_approx("shot", [0.5, 0.9], accuracy).alias("__q"),
    )
    return out.select(
        "state",
        "n_incidents",
        F.col("__q")[0].cast("long").alias("median_shot"),
        F.col("__q")[1].cast("long").alias("p90_shot"),
    ).orderBy(F.asc_nulls_first("state"))


def approx_top_cities(incidents: DataFrame, phi: float = 0.01) -> DataFrame:
    """(state, city) pairs holding at least ``phi`` of all incidents.

    Pair counts are exact (a partial aggregate keeps the shuffle to one row
    per pair and task); the total is a scalar subquery, not a join.
    """
    total = incidents.select(F.count(F.lit(1))).scalar()
    pairs = (
        incidents.where(F.col("state").isNotNull() & F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    # In decimals, so that a pair with exactly the share phi is in.
    return pairs.where(F.col("count_estimate") >= F.lit(Decimal(str(phi))) * total).orderBy(
        F.desc("count_estimate"), "state", "city"
    )


def _unit_hash(cols: list[str], seed: int) -> F.Column:
    """A value in [0, 1) from a 64-bit hash of the row's columns and ``seed``."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def stratified_sample_by_state(
    incidents: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Keep each incident independently with probability ``fraction``.

    The decision is a hash of the incident's own columns, so it is the same
    in every state, independent of partitioning, and identical when a lost task
    is recomputed.
    """
    return incidents.where(_unit_hash(INCIDENT_COLUMNS, seed) < F.lit(fraction)).select(
        *INCIDENT_COLUMNS
    )
