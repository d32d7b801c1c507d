"""Streams over several arriving files equal their batch counterparts."""

from __future__ import annotations

import statistics
import tempfile
from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from incidentkit.plans import bursts, panel
from incidentkit.plans.incidents import dedup_incidents
from incidentkit.sources.files import read_incidents_raw, read_states, read_victim_tables
from incidentkit.storage import loading
from incidentkit.storage.maintenance import latest_per_key
from incidentkit.streaming import jobs as stream_jobs
from tests.conftest import sf_dir
from tests.helpers import as_bag

N_FILES = 4


def _bag(df):
    return as_bag(tuple(r) for r in df.collect())


STREAMS = [
    stream_jobs.stream_load_reports,
    stream_jobs.stream_dedup_reports,
    stream_jobs.stream_upsert_latest_reports,
    stream_jobs.stream_state_year_panel,
    stream_jobs.stream_city_sessions,
    stream_jobs.stream_rolling_30_day_counts,
    stream_jobs.stream_state_alerts,
    stream_jobs.stream_daily_incident_counts,
]


def _arrival_folder(spark):
    """The tables of sf0.001 and a function that lets parts of incidents_raw arrive."""
    src = sf_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/arrivals"
    raw = read_incidents_raw(spark, src)
    ranked = raw.withColumn("__part", F.ntile(N_FILES).over(Window.orderBy("reported_at")))

    def arrive(*parts):
        for i in parts:
            ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
                f"{folder}/incidents_raw_{i:03d}.parquet"
            )

    read_states(spark, src).write.parquet(f"{folder}/states.parquet")
    for name, df in read_victim_tables(spark, src).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder, arrive


def test_streams_match_batch(spark):
    folder, arrive = _arrival_folder(spark)
    arrive(1, 2)
    for stream in STREAMS:
        stream(spark, folder, pattern="incidents_raw_*.parquet", max_files=1)
    arrive(3, 4)
    raw = spark.read.schema(read_incidents_raw(spark, sf_dir("sf0.001")).schema).parquet(
        f"{folder}/incidents_raw_*.parquet"
    )
    inc = dedup_incidents(raw)
    kwargs = dict(pattern="incidents_raw_*.parquet")

    def run(fn, **extra):
        return fn(spark, folder, **kwargs, **extra)

    loaded = run(stream_jobs.stream_load_reports)
    valid = loading.tag_reports(raw).where("load_status = 'valid'").select(*raw.columns)
    assert _bag(loaded) == _bag(valid)
    stored = spark.table("stream_reports_by_status")
    assert stored.count() == raw.count()
    assert _bag(run(stream_jobs.stream_dedup_reports)) == _bag(inc)
    assert _bag(spark.table("stream_incidents")) == _bag(inc)
    assert _bag(run(stream_jobs.stream_upsert_latest_reports)) == _bag(latest_per_key(raw))

    victims = read_victim_tables(spark, folder)
    states = read_states(spark, folder)
    want_panel = panel.state_year_panel(inc, states, victims)
    assert _bag(run(stream_jobs.stream_state_year_panel)) == _bag(want_panel)

    city_days = bursts.daily_counts(inc, ["state", "city"])
    assert _bag(run(stream_jobs.stream_city_sessions)) == _bag(bursts.city_bursts(city_days))
    state_days = bursts.daily_counts(inc, ["state"])
    assert _bag(run(stream_jobs.stream_rolling_30_day_counts)) == _bag(
        bursts.rolling_counts(state_days)
    )
    assert _bag(run(stream_jobs.stream_state_alerts)) == _bag(
        bursts.state_week_alerts(bursts.weekly_counts(inc))
    )

    deadline = F.to_timestamp(F.to_date("incident_ts")) + F.expr("INTERVAL 31 DAYS")
    accepted = raw.where(F.col("incident_ts").isNotNull() & (F.col("reported_at") < deadline))
    want_daily = (
        dedup_incidents(accepted)
        .groupBy(F.to_date("incident_ts").alias("incident_date"))
        .agg(F.count(F.lit(1)).alias("number_incidents"))
    )
    assert _bag(run(stream_jobs.stream_daily_incident_counts)) == _bag(want_daily)
    assert spark.table("stream_late_reports").count() == raw.count() - accepted.count()

    # only incidents of days that may still change are kept
    paths = stream_jobs.StreamPaths(spark, "stream_daily_incident_counts", folder, kwargs["pattern"], 30)
    open_days = stream_jobs.BatchVersions(spark, f"{paths.output}/open-days")
    kept = spark.read.parquet(open_days.latest())
    last = raw.agg(F.max("reported_at")).scalar()
    assert _bag(kept) == _bag(dedup_incidents(accepted.where(deadline > F.lit(last))))
    assert 0 < spark.read.parquet(open_days.latest(before=2)).count() < inc.count() / 10

    # a second run finds nothing new and returns the same rows
    assert _bag(run(stream_jobs.stream_dedup_reports)) == _bag(inc)
    assert _bag(run(stream_jobs.stream_state_year_panel)) == _bag(want_panel)


def test_rolling_and_bursts_by_brute_force(spark):
    rows = [("S", "c", d) for d in ["2020-01-01", "2020-01-08", "2020-01-16", "2020-01-17", "2020-03-01"]]
    df = spark.createDataFrame(rows, "state string, city string, d string").select(
        "state", "city", F.to_date("d").alias("incident_date"), F.lit(1).cast("long").alias("n_day")
    )
    got = [tuple(r)[2:] for r in bursts.city_bursts(df).collect()]
    assert [(str(a), str(b), n) for a, b, n in got] == [
        ("2020-01-01", "2020-01-08", 2),
        ("2020-01-16", "2020-01-17", 2),
        ("2020-03-01", "2020-03-01", 1),
    ]
    roll = [r.n_30_days for r in bursts.rolling_counts(df.drop("city")).collect()]
    assert roll == [1, 2, 3, 4, 1]  # 2020-03-01 looks back to 2020-02-01 only


def test_quiet_weeks_lower_the_usual_level(spark):
    # Two incidents every fourth week, then six.  T has too short a history.
    rows = [("S", week * 7, 2) for week in range(0, 40, 4)] + [("S", 280, 6), ("T", 0, 9), ("T", 7, 90)]
    weeks = spark.createDataFrame(rows, "state string, day int, n_week long").select(
        "state", F.date_add(F.lit("2020-01-06").cast("date"), F.col("day")).alias("week_start"), "n_week"
    )
    history = [2 if week % 4 == 0 else 0 for week in range(40)]
    (alert,) = bursts.state_week_alerts(weeks).collect()
    assert (alert.state, alert.n_week, alert.history_weeks) == ("S", 6, 40)
    assert abs(alert.baseline_mean - statistics.mean(history)) < 1e-9
    assert abs(alert.baseline_sd - statistics.stdev(history)) < 1e-9


def test_new_days_merge_stored_bursts(spark):
    kind = "state string, city string, incident_date date, n_day long"

    def days(*rows):
        made = [("S", c, date.fromisoformat(d), n) for c, d, n in rows]
        return bursts.single_day_bursts(spark.createDataFrame(made, kind))

    stored = bursts.merged_bursts(days(("c", "2020-01-01", 1), ("c", "2020-01-15", 2), ("d", "2020-01-01", 5)))
    assert stored.count() == 3
    # a late report closes the gap, and the first day now counts two
    merged = bursts.merged_bursts(stored.unionByName(days(("c", "2020-01-08", 1), ("c", "2020-01-01", 2))))
    got = {(r.city, str(r.burst_start), str(r.burst_end), r.n_incidents) for r in merged.collect()}
    assert got == {("c", "2020-01-01", "2020-01-15", 5), ("d", "2020-01-01", "2020-01-01", 5)}
