"""Whether incidents are followed by others in the same city sooner than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentkit.session import ensure_checkpoint_dir


def _pairs_within(n: str | Column) -> Column:
    """Unordered pairs among ``n`` incidents."""
    n = F.col(n) if isinstance(n, str) else n
    return F.shiftright(n * (n - 1), 1)


def _pairs_by_gap(per_day: DataFrame, place: list[str], max_gap: int, name: str) -> DataFrame:
    """(gap_days, name): pairs of incidents in one place that are so many days apart."""
    ahead = per_day.select(
        *place, "day", "n", F.explode(F.sequence(F.lit(0), F.lit(max_gap))).alias("gap_days")
    ).withColumn("day", F.date_add("day", F.col("gap_days")))
    later = per_day.select(*place, "day", F.col("n").alias("n_later"))
    pairs = F.when(F.col("gap_days") == 0, _pairs_within("n")).otherwise(F.col("n") * F.col("n_later"))
    return ahead.join(later, [*place, "day"]).groupBy("gap_days").agg(F.sum(pairs).alias(name))


def near_repeat_clustering(reports: DataFrame, max_gap: int = 30) -> DataFrame:
    """Pairs of incidents by days between them: all, those in one city, and the ratio to chance.

    An incident is the latest report of its id, with a date, state and city.  By chance,
    the share of pairs in one city would be the same at every gap: ``expected_pairs``.
    Pairs are never formed.  Their numbers are products of the incidents per day, so the
    work after one scan has ``max_gap`` + 1 rows for each city and day.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    latest = reports.groupBy("incident_id").agg(
        F.max(F.struct("reported_at", F.to_date("incident_ts").alias("day"), "state", "city")).alias("r")
    )
    per_city = (
        latest.where("r.day IS NOT NULL AND r.state IS NOT NULL AND r.city IS NOT NULL")
        .groupBy("r.state", "r.city", "r.day").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    per_day = per_city.groupBy("day").agg(F.sum("n").alias("n"))
    in_cities = per_city.groupBy("state", "city").agg(F.sum("n").alias("n"))
    local, total = in_cities.agg(F.sum(_pairs_within("n")), _pairs_within(F.sum("n"))).first()
    gaps = reports.sparkSession.range(max_gap + 1).select(F.col("id").cast("int").alias("gap_days"))
    counted = (
        gaps.join(_pairs_by_gap(per_day, [], max_gap, "all_pairs"), "gap_days", "left")
        .join(_pairs_by_gap(per_city, ["state", "city"], max_gap, "local_pairs"), "gap_days", "left")
        .na.fill(0, ["all_pairs", "local_pairs"])
    )
    expected = F.col("all_pairs") * F.lit(local / total if total else 0.0)
    return counted.select("gap_days", "all_pairs", "local_pairs", expected.alias("expected_pairs")).withColumn(
        "ratio", F.try_divide("local_pairs", "expected_pairs")
    )
