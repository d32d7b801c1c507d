"""Compacting, merging and filling stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentkit.plans.panel import zero_rows_for_summary
from incidentkit.sources import catalog
from incidentkit.sources.schema import DEFAULT_YEARS, INCIDENT_COLUMNS, PANEL_COLUMNS
from incidentkit.storage import parts

#: Ids in one part of a merged table: at about 100 bytes a report, files of some 100 MB.
IDS_PER_PART = 1_000_000


def compact_table(spark: SparkSession, table: str, key: Sequence[str] = INCIDENT_COLUMNS) -> DataFrame:
    """Delete surplus copies from stored ``table``, keeping one row per ``key``.

    The deduplicated rows are written as a new version and the table is
    repointed in one catalog operation: a stopped job leaves the old contents,
    and readers see either the old or the new rows.  Which of several rows
    differing only outside ``key`` survives is not fixed.
    """
    current = spark.table(table)
    compacted = current.dropDuplicates(list(key))
    return catalog.replace_table(spark, compacted, table, catalog.partition_columns(spark, table))


def latest_per_key(
    rows: DataFrame, key: str = "incident_id", order_col: str = "reported_at"
) -> DataFrame:
    """One row per ``key``: a row with the greatest ``order_col``.

    Written as an aggregate of ``max(struct(order_col, row))``: it combines
    partially in every task, so a key with very many reports never gathers
    them in one place, and the outcome does not depend on input order.
    """
    others = [c for c in rows.columns if c not in (key, order_col)]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("__best")
    picked = rows.groupBy(key).agg(best)
    fields = {c: F.col(f"__best.{c}").alias(c) for c in others + [order_col]}
    fields[key] = F.col(key)
    return picked.select(*[fields[c] for c in rows.columns])


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    key: str = "incident_id",
    order_col: str = "reported_at",
    ids_per_part: int = IDS_PER_PART,
) -> DataFrame:
    """Merge a batch of reports into ``table`` keeping each key's latest report.

    The rows are kept in parts of ``ids_per_part`` ids; only parts that the batch has
    ids of are rewritten.  ``<table>_parts`` lists the current ones, and ``table`` is a
    view over them.  A report never replaces one with a later ``order_col``, so batch
    order and size do not matter, and reapplying a batch changes nothing.
    """
    listed = f"{table}_parts"
    current = parts.read_listing(spark.table(listed)) if catalog.table_exists(spark, listed) else {}
    merged = parts.merge_parts(
        batch, parts.id_range(key, ids_per_part), current, catalog.versions_root(spark, table),
        lambda rows: latest_per_key(rows, key, order_col),
    )
    if not merged:
        return batch.limit(0)
    catalog.replace_table(spark, parts.listing_frame(spark, merged), listed)
    return parts.publish_parts(spark, table, merged, batch.columns)


def fill_years_one_by_one(
    spark: SparkSession,
    summary: DataFrame,
    states: DataFrame,
    table: str,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Store ``summary`` as ``table``, then append each year's zero rows in turn.

    ``<table>_filled_years`` holds the requested years and those finished.  A call for the
    same years after a stop goes on after the last finished one; any other call, one
    after a finished run included, starts over from ``summary``.  A year's zero rows are
    for the cells that the stored table lacks, so doing a year again adds nothing.
    """
    progress = f"{table}_filled_years"
    years = sorted({int(y) for y in years})
    kind = "year INT, filled BOOLEAN"
    known = spark.table(progress).collect() if catalog.table_exists(spark, progress) else []
    done = {r.year for r in known if r.filled}
    if not catalog.table_exists(spark, table) or {r.year for r in known} != set(years) or done == set(years):
        # Without progress first, so that a stop in between starts over as well.
        catalog.replace_table(spark, spark.createDataFrame([], kind), progress)
        catalog.replace_table(spark, summary.select(*PANEL_COLUMNS), table)
        catalog.replace_table(spark, spark.createDataFrame([(y, False) for y in years], kind), progress)
        done = set()
    for year in years:
        if year not in done:
            zeros = zero_rows_for_summary(spark.table(table), states, [year]).checkpoint()
            catalog.append_rows(spark, zeros.select(*PANEL_COLUMNS), table)
            catalog.append_rows(spark, spark.createDataFrame([(year, True)], kind), progress)
    return spark.table(table)
