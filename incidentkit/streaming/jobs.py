"""Streaming versions of the loading, dedup, count and panel jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from incidentkit.functions.calendar import calendar_year, incident_date
from incidentkit.operators.fanout import join_side_stats, multiplicity, side_sum_over_join
from incidentkit.plans import bursts
from incidentkit.plans.panel import SOURCES, victim_stats, zero_rows_for_summary
from incidentkit.session import checkpoint_root, new_version_id, source_tag, warehouse_root
from incidentkit.sources import catalog
from incidentkit.sources.files import read_states, read_victim_tables
from incidentkit.sources.schema import (
    DEFAULT_YEARS,
    INCIDENT_COLUMNS,
    INCIDENTS_RAW_SCHEMA,
    PANEL_COLUMNS,
    RAW_COLUMNS,
    VICTIM_MEASURES,
)
from incidentkit.storage import parts
from incidentkit.storage.loading import VALID, tag_reports
from incidentkit.storage.maintenance import IDS_PER_PART, latest_per_key

REPORT_FILES = "incidents_raw*.parquet"

RAW_DDL = (
    "incident_id BIGINT, incident_ts TIMESTAMP_NTZ, state STRING, city STRING, "
    "address STRING, n_killed BIGINT, n_injured BIGINT, reported_at TIMESTAMP_NTZ"
)
DAILY_DDL = "incident_date DATE, number_incidents BIGINT, is_final BOOLEAN"
#: Groups that the cities' bursts are stored in; a batch rewrites those of its cities.
CITY_GROUPS = 64
PANEL_DDL = (
    "state STRING, year INT, total_incidents BIGINT, total_killed BIGINT, "
    "total_injured BIGINT, total_ck BIGINT, total_ci BIGINT, total_tk BIGINT, total_ti BIGINT"
)


def report_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = REPORT_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arriving report files in ``source_dir`` matching ``pattern``, as a stream.

    ``pattern`` is a glob below ``source_dir``; it may name files or folders of
    Parquet part files.
    """
    reader = spark.readStream.schema(INCIDENTS_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


class StreamPaths:
    """Checkpoint and output folders of one job over one source."""

    def __init__(self, spark: SparkSession, name: str, source_dir: str, pattern: str, *settings: object):
        # Other settings give other results, so they have their own progress.
        tag = source_tag(source_dir, pattern, warehouse_root(spark), *map(str, settings))
        self.name = name
        self.checkpoint = f"{checkpoint_root(spark)}/incidentkit-streams/{name}/{tag}"
        self.output = f"{warehouse_root(spark)}/_streams/{name}/{tag}"

    def checkpoint_for(self, part: str) -> str:
        return f"{self.checkpoint}/{part}"


def _run_until_caught_up(writer: DataStreamWriter, once: bool) -> None:
    """Start a query; with ``once`` process what has arrived and stop."""
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    else:
        writer.start()


class BatchVersions:
    """Per-micro-batch result folders of a stream: ``<root>/batch_<id>/<attempt>``.

    Every attempt writes a fresh folder, and a folder counts once its writer
    committed it (``_SUCCESS``).  Replaying a batch after a failure writes
    another attempt with the same rows, so results are exactly-once without
    deleting anything.  The newest committed batch is the current result, and
    it is found on storage, so it survives the loss of the session catalog.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def write(self, df: DataFrame, batch_id: int) -> str:
        location = f"{self.root}/batch_{batch_id:012d}/{new_version_id()}"
        df.write.mode("errorifexists").parquet(location)
        return location

    def latest(self, before: int | None = None) -> str | None:
        """Newest committed attempt folder (of a batch id below ``before``)."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return None
        batches = sorted(
            (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
            reverse=True,
        )
        for name in batches:
            if not name.startswith("batch_"):
                continue
            if before is not None and int(name[len("batch_"):]) >= before:
                continue
            batch_path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            for attempt in sorted(st.getPath().getName() for st in fs.listStatus(batch_path)):
                marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{attempt}/_SUCCESS")
                if fs.exists(marker):
                    return f"{self.root}/{name}/{attempt}"
        return None

    def publish(self, table: str, schema_ddl: str) -> DataFrame:
        """Point catalog table ``table`` at the newest committed result."""
        location = self.latest()
        if location is None:
            return self.spark.createDataFrame([], schema_ddl)
        df = self.spark.read.parquet(location)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        catalog.register_table(self.spark, table, location, ddl)
        return self.spark.table(table)


class BatchParts:
    """A table kept in parts (see ``storage.parts``) that each micro-batch merges into.

    The listing of each batch is stored under its id.  A replayed batch starts from the
    listing before it, so it gives the same rows again.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: str, part: Column, combine: Callable[[DataFrame], DataFrame]
    ):
        self.spark, self.root, self.table, self.part, self.combine = spark, root, table, part, combine
        self.listings = BatchVersions(spark, f"{root}/listings")

    def _listing(self, before: int | None = None) -> parts.Listing:
        stored = self.listings.latest(before)
        return parts.read_listing(self.spark.read.schema(parts.LISTING_DDL).parquet(stored)) if stored else {}

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        merged = parts.merge_parts(batch, self.part, self._listing(batch_id), f"{self.root}/parts", self.combine)
        self.listings.write(parts.listing_frame(self.spark, merged), batch_id)
        if merged:
            parts.publish_parts(self.spark, self.table, merged, batch.columns)

    def publish(self, columns: list[str], schema_ddl: str) -> DataFrame:
        """Let the table's view show ``columns`` of the newest parts."""
        listing = self._listing()
        if not listing:
            return self.spark.createDataFrame([], schema_ddl)
        return parts.publish_parts(self.spark, self.table, listing, columns)


def _replace_each_batch(
    spark: SparkSession, versions: BatchVersions, table: str, build: Callable[[DataFrame], DataFrame]
):
    """foreachBatch handler: store ``build(batch)`` as this batch's result."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        location = versions.write(build(batch), batch_id)
        df = spark.read.parquet(location)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        catalog.register_table(spark, table, location, ddl)

    return handle


# --- append-only streams ---------------------------------------------------


def stream_load_reports(
    spark: SparkSession, source_dir: str, pattern: str = REPORT_FILES, once: bool = True, max_files: int | None = None
) -> DataFrame:
    """Load arriving reports with validation; invalid rows go to quarantine.

    The file sink commits each micro-batch exactly once through its metadata
    log.  Table ``stream_reports_by_status`` has the committed rows, valid and
    quarantined, with ``load_status`` and the rules they broke.
    """
    paths = StreamPaths(spark, "stream_load_incident_reports", source_dir, pattern)
    tagged = tag_reports(report_stream(spark, source_dir, pattern, max_files))
    writer = (
        tagged.writeStream.format("parquet")
        .partitionBy("load_status")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint_for("sink"))
        .outputMode("append")
    )
    _run_until_caught_up(writer, once)
    return loaded_reports(spark, paths.output)


LOADED_DDL = RAW_DDL + ", broken_rules ARRAY<STRING>, load_status STRING"


def _sink_rows(spark: SparkSession, output: str, ddl: str, table: str) -> DataFrame:
    """Committed rows of a file-sink folder, registered as ``table`` (empty before the first batch)."""
    catalog.register_table(spark, table, output, ddl)
    return spark.table(table)


def loaded_reports(spark: SparkSession, output: str) -> DataFrame:
    """Valid rows of a streaming load (committed batches only)."""
    rows = _sink_rows(spark, output, LOADED_DDL, "stream_reports_by_status")
    return rows.where(F.col("load_status") == VALID).select(*RAW_COLUMNS)


def quarantined_reports(spark: SparkSession, output: str) -> DataFrame:
    """Rows a streaming load set aside, with the rules they broke."""
    rows = _sink_rows(spark, output, LOADED_DDL, "stream_reports_by_status")
    return rows.where(F.col("load_status") != VALID).select(*RAW_COLUMNS, "broken_rules")


def stream_dedup_reports(
    spark: SparkSession, source_dir: str, pattern: str = REPORT_FILES, once: bool = True, max_files: int | None = None
) -> DataFrame:
    """Emit each distinct seven-column incident row once, as reports arrive."""
    paths = StreamPaths(spark, "stream_dedup_reports", source_dir, pattern)
    distinct = report_stream(spark, source_dir, pattern, max_files).select(*INCIDENT_COLUMNS).dropDuplicates()
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint_for("sink"))
        .outputMode("append")
    )
    _run_until_caught_up(writer, once)
    ddl = ", ".join(RAW_DDL.split(", ")[:7])
    return _sink_rows(spark, paths.output, ddl, "stream_incidents").select(*INCIDENT_COLUMNS)


# --- merged table ----------------------------------------------------------


def stream_upsert_latest_reports(
    spark: SparkSession,
    source_dir: str,
    pattern: str = REPORT_FILES,
    table: str = "current_incidents_stream",
    once: bool = True, max_files: int | None = None,
) -> DataFrame:
    """Merge each micro-batch into a table holding each id's latest report.

    Only the parts of the table that a batch has ids of are rewritten.  The greatest
    ``reported_at`` wins, so the merge is idempotent and order-free.
    """
    paths = StreamPaths(spark, "stream_upsert_latest_reports", source_dir, pattern)
    kept = BatchParts(spark, paths.output, table, parts.id_range("incident_id", IDS_PER_PART), latest_per_key)
    writer = (
        report_stream(spark, source_dir, pattern, max_files)
        .select(*RAW_COLUMNS)
        .writeStream.foreachBatch(kept.merge)
        .option("checkpointLocation", paths.checkpoint_for("merge"))
    )
    _run_until_caught_up(writer, once)
    return kept.publish(RAW_COLUMNS, RAW_DDL)


# --- aggregated streams ----------------------------------------------------


def _distinct_incidents(stream: DataFrame) -> DataFrame:
    """Distinct seven-column rows of a report stream (state-store dedup)."""
    return stream.select(*INCIDENT_COLUMNS).dropDuplicates()


def stream_daily_incident_counts(
    spark: SparkSession,
    source_dir: str,
    pattern: str = REPORT_FILES,
    late_after_days: int = 30,
    once: bool = True, max_files: int | None = None,
) -> DataFrame:
    """Distinct incidents per incident day, accepting reports up to a month late.

    A report is accepted when it arrives less than ``late_after_days + 1``
    days after midnight of its incident date; later ones go to the table
    ``stream_late_reports``.

    Reports arrive in the order of ``reported_at``, so a day can't change any more once
    a report arrived at or after its deadline.  Its count is then final, and its
    incidents are forgotten: only those of days still open are kept to tell repeated
    reports, however long the stream runs.  A report out of that order doesn't change a
    final count.
    """
    paths = StreamPaths(spark, "stream_daily_incident_counts", source_dir, pattern, late_after_days)
    counts = BatchVersions(spark, f"{paths.output}/results")
    open_days = BatchVersions(spark, f"{paths.output}/open-days")
    table = "stream_daily_incident_counts"
    stream = report_stream(spark, source_dir, pattern, max_files)
    day = incident_date()

    def deadline(date: Column) -> Column:
        return F.to_timestamp(date) + F.make_interval(days=F.lit(late_after_days + 1))

    accepted = F.coalesce(F.col("incident_ts").isNotNull() & (F.col("reported_at") < deadline(day)), F.lit(False))
    late_writer = (
        stream.where(~accepted)
        .writeStream.format("parquet")
        .option("path", f"{paths.output}/late")
        .option("checkpointLocation", paths.checkpoint_for("late"))
        .outputMode("append")
    )
    _run_until_caught_up(late_writer, once)
    _sink_rows(spark, f"{paths.output}/late", RAW_DDL, "stream_late_reports")

    def count(batch: DataFrame, batch_id: int) -> None:
        latest = batch.select(F.max("reported_at")).scalar()
        rows = batch.where(accepted).select(*INCIDENT_COLUMNS)
        known, finished = open_days.latest(batch_id), counts.latest(batch_id)
        if known:
            rows = rows.unionByName(spark.read.parquet(known))
        done = spark.read.parquet(finished).where("is_final") if finished else None
        if done:
            rows = rows.join(done, day == done["incident_date"], "left_anti")
        incidents = rows.distinct().persist()

        def closed(date: Column) -> Column:
            return F.coalesce(deadline(date) <= F.lit(latest), F.lit(False))

        result = (
            incidents.groupBy(day.alias("incident_date")).agg(F.count(F.lit(1)).alias("number_incidents"))
            .withColumn("is_final", closed(F.col("incident_date")))
        )
        if done:
            result = result.unionByName(done)
        counts.write(result.coalesce(1), batch_id)
        open_days.write(incidents.where(~closed(day)), batch_id)
        incidents.unpersist()
        counts.publish(table, DAILY_DDL)

    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", paths.checkpoint_for("counts"))
    _run_until_caught_up(writer, once)
    return counts.publish(table, DAILY_DDL).select("incident_date", "number_incidents")


def stream_state_year_panel(
    spark: SparkSession,
    source_dir: str,
    pattern: str = REPORT_FILES,
    years: Iterable[int] = DEFAULT_YEARS,
    table: str = "state_year_panel_stream",
    once: bool = True, max_files: int | None = None,
) -> DataFrame:
    """Keep the state-by-year panel current as reports arrive.

    Distinct incidents are joined to per-incident victim statistics from the
    static victim tables; the state store keeps the per-(state, year) sums;
    each micro-batch rewrites the small panel (sums plus zero rows) atomically.
    """
    years = list(years)
    paths = StreamPaths(spark, "stream_state_year_panel", source_dir, pattern, *sorted(years))
    versions = BatchVersions(spark, f"{paths.output}/results")
    stats = victim_stats(read_victim_tables(spark, source_dir))
    states = read_states(spark, source_dir)
    incidents = _distinct_incidents(report_stream(spark, source_dir, pattern, max_files)).select(
        "incident_id", "state", calendar_year().alias("year"), "n_killed", "n_injured"
    )
    joined = join_side_stats(incidents, stats, SOURCES)
    rows = multiplicity(SOURCES)
    aggs = [
        F.sum(rows).cast("long").alias("total_incidents"),
        F.sum(F.col("n_killed") * rows).cast("long").alias("total_killed"),
        F.sum(F.col("n_injured") * rows).cast("long").alias("total_injured"),
    ]
    for source in SOURCES:
        aggs.append(
            F.sum(side_sum_over_join(source, SOURCES)).cast("long").alias(
                f"total_{VICTIM_MEASURES[source]}"
            )
        )
    summary_stream = joined.groupBy("state", "year").agg(*aggs)
    def build(summary: DataFrame) -> DataFrame:
        return summary.select(*PANEL_COLUMNS).unionByName(
            zero_rows_for_summary(summary, states, years)
        )

    writer = (
        summary_stream.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(spark, versions, table, build))
        .option("checkpointLocation", paths.checkpoint_for("panel"))
    )
    _run_until_caught_up(writer, once)
    return versions.publish(table, PANEL_DDL)


def _stream_daily(stream: DataFrame, keys: list[str]) -> DataFrame:
    return bursts.daily_counts(_distinct_incidents(stream), keys)


def stream_city_sessions(
    spark: SparkSession,
    source_dir: str,
    pattern: str = REPORT_FILES,
    gap_days: int = 7,
    once: bool = True, max_files: int | None = None,
) -> DataFrame:
    """Bursts of each city's incidents; late reports may merge them.

    A batch passes on only the city-days that it changed.  They are merged into the
    stored bursts of their cities, which are kept in groups of cities.
    """
    paths = StreamPaths(spark, "stream_city_sessions", source_dir, pattern, gap_days)
    city_days = _stream_daily(report_stream(spark, source_dir, pattern, max_files), ["state", "city"])
    kept = BatchParts(
        spark, paths.output, "stream_city_sessions", parts.key_group(["state", "city"], CITY_GROUPS),
        lambda rows: bursts.merged_bursts(rows, gap_days),
    )
    writer = (
        city_days.writeStream.outputMode("update")
        .foreachBatch(lambda days, batch_id: kept.merge(bursts.single_day_bursts(days), batch_id))
        .option("checkpointLocation", paths.checkpoint_for("bursts"))
    )
    _run_until_caught_up(writer, once)
    return kept.publish(
        bursts.BURST_COLUMNS, "state STRING, city STRING, burst_start DATE, burst_end DATE, n_incidents BIGINT"
    )


def stream_rolling_30_day_counts(
    spark: SparkSession,
    source_dir: str,
    pattern: str = REPORT_FILES,
    days: int = 30,
    once: bool = True, max_files: int | None = None,
) -> DataFrame:
    """Per state and incident day, incidents in the trailing ``days`` days."""
    paths = StreamPaths(spark, "stream_rolling_30_day_counts", source_dir, pattern, days)
    versions = BatchVersions(spark, f"{paths.output}/results")
    state_days = _stream_daily(report_stream(spark, source_dir, pattern, max_files), ["state"])
    table = "stream_rolling_30_day_counts"
    writer = (
        state_days.writeStream.outputMode("complete")
        .foreachBatch(
            _replace_each_batch(spark, versions, table, lambda b: bursts.rolling_counts(b, days))
        )
        .option("checkpointLocation", paths.checkpoint_for("rolling"))
    )
    _run_until_caught_up(writer, once)
    return versions.publish(table, "state STRING, incident_date DATE, n_day BIGINT, n_30_days BIGINT")


def stream_state_alerts(
    spark: SparkSession, source_dir: str, pattern: str = REPORT_FILES, once: bool = True, max_files: int | None = None
) -> DataFrame:
    """Weeks in which a state's incidents exceed its usual weekly level."""
    paths = StreamPaths(spark, "stream_state_alerts", source_dir, pattern)
    versions = BatchVersions(spark, f"{paths.output}/results")
    weeks = bursts.weekly_counts(_distinct_incidents(report_stream(spark, source_dir, pattern, max_files)))
    table = "stream_state_alerts"
    writer = (
        weeks.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(spark, versions, table, bursts.state_week_alerts))
        .option("checkpointLocation", paths.checkpoint_for("alerts"))
    )
    _run_until_caught_up(writer, once)
    return versions.publish(table, "state STRING, week_start DATE, n_week BIGINT, history_weeks BIGINT, baseline_mean DOUBLE, baseline_sd DOUBLE")
