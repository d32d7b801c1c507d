"""Stored tables: replacement, quarantine, compaction, merges and fills."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from incidentkit import jobs
from incidentkit.plans.incidents import dedup_incidents
from incidentkit.sources import catalog
from incidentkit.sources.schema import INCIDENT_COLUMNS, RAW_COLUMNS
from incidentkit.storage import loading, maintenance
from tests.conftest import sf_dir
from tests.fixtures import raw_frame, states_frame, victim_frames, write_folder, ts
from tests.helpers import as_bag


def _bag(df):
    return as_bag(tuple(r) for r in df.collect())


def test_replace_table_is_a_swap_not_an_append(spark):
    first = catalog.replace_table(spark, spark.range(5), "swap_demo")
    assert first.count() == 5
    catalog.create_or_replace_view(spark, "swap_demo_view", "swap_demo")
    catalog.replace_table(spark, spark.range(3), "swap_demo")
    assert spark.table("swap_demo").count() == 3
    assert spark.table("swap_demo_view").count() == 3
    catalog.append_rows(spark, spark.range(10, 12), "swap_demo")
    assert spark.table("swap_demo_view").count() == 5


def test_replace_from_itself_writes_a_new_version(spark):
    catalog.replace_table(spark, spark.range(4), "self_source")
    before = catalog.table_location(spark, "self_source")
    catalog.replace_table(spark, spark.table("self_source").where("id > 1"), "self_source")
    assert spark.table("self_source").count() == 2
    assert catalog.table_location(spark, "self_source") != before
    assert spark.read.parquet(before).count() == 4  # the old version is untouched


def test_load_reports_quarantines_every_bad_row(spark):
    # made-up reports with a missing id, a missing time and negative counts
    bad = [
        (None, ts("2020-01-01 00:00:00"), "Alder", "Ashby", "x", 1, 1),
        (8, None, "Alder", "Ashby", "x", 1, 1),
        (9, ts("2020-01-01 00:00:00"), "Alder", "Ashby", "x", -1, 1),
        (10, ts("2020-01-01 00:00:00"), "Alder", "Ashby", "x", 0, -1),
        (11, ts("2020-01-01 00:00:00"), "Alder", "Ashby", "x", None, None),
    ]
    raw = raw_frame(spark, extra=bad)
    valid = loading.load_reports(spark, raw, "reports_t", "reports_q")
    quarantined = spark.table("reports_q")
    assert valid.count() + quarantined.count() == raw.count()
    assert valid.count() == raw.count() - 4
    rules = {r.incident_id: list(r.broken_rules) for r in quarantined.collect()}
    assert rules[9] == ["n_killed_negative"] and rules[8] == ["incident_ts_missing"]
    assert spark.table("reports_t").where("incident_year = 2019").count() == 6
    again = loading.load_reports(spark, raw, "reports_t", "reports_q")
    assert _bag(again) == _bag(valid)


def test_load_victims_tags_and_quarantines(spark):
    victims = victim_frames(spark)
    victims["teens_killed"] = spark.createDataFrame([(4, 1), (5, -1)], "incident_id long, n_killed long")
    out = loading.load_victims(spark, victims, "victims_t", "victims_q")
    assert out.count() == 8 and spark.table("victims_q").count() == 1
    tags = {(r.age_group, r.outcome) for r in out.collect()}
    assert tags == {("child", "killed"), ("child", "injured"), ("teen", "killed"), ("teen", "injured")}


def test_compact_in_place_keeps_distinct_rows(spark):
    raw = raw_frame(spark)
    catalog.replace_table(spark, raw, "raw_reports_t")
    compacted = maintenance.compact_table(spark, "raw_reports_t")
    assert compacted.count() == 7
    assert compacted.columns == RAW_COLUMNS
    again = maintenance.compact_table(spark, "raw_reports_t")
    assert _bag(again.select(*INCIDENT_COLUMNS)) == _bag(dedup_incidents(raw))


def test_merge_latest_is_order_free(spark):
    rows = [
        (1, ts("2020-01-01 00:00:00"), "A", "c", "a", 1, 1, ts("2020-01-02 00:00:00")),
        (1, ts("2020-01-01 00:00:00"), "A", "c", "a", 2, 1, ts("2020-01-05 00:00:00")),
        (1, ts("2020-01-01 00:00:00"), "A", "c", "a", 3, 1, ts("2020-01-03 00:00:00")),
        (2, ts("2020-02-01 00:00:00"), "B", "c", "a", 0, 1, ts("2020-02-02 00:00:00")),
        (2, ts("2020-02-01 00:00:00"), "B", "c", "a", 0, 1, ts("2020-02-02 00:00:00")),
    ]
    schema = raw_frame(spark).schema
    batches = [spark.createDataFrame(rows[i : i + 2], schema) for i in range(0, 5, 2)]
    for b in batches:
        maintenance.merge_latest(spark, b, "current_a")
    for b in reversed(batches):
        maintenance.merge_latest(spark, b, "current_b")
    maintenance.merge_latest(spark, batches[0], "current_b")
    a, b = _bag(spark.table("current_a")), _bag(spark.table("current_b"))
    assert a == b and len(a) == 2
    killed = {r.incident_id: r.n_killed for r in spark.table("current_a").collect()}
    assert killed == {1: 2, 2: 0}


def test_merge_rewrites_only_the_parts_it_touches(spark, monkeypatch):
    raw = raw_frame(spark)
    rows = [(i, None, "A", "c", "a", 0, 0, ts("2020-01-02 00:00:00")) for i in (-3, 5, 12, 25, None)]
    maintenance.merge_latest(spark, spark.createDataFrame(rows, raw.schema), "in_parts", ids_per_part=10)
    before = {r.part: r.folder for r in spark.table("in_parts_parts").collect()}
    assert set(before) == {-10, 0, 10, 20, None}
    later = [(i, None, "B", "c", "a", 0, 0, ts("2020-01-03 00:00:00")) for i in (12, 13, None)]
    batch = spark.createDataFrame(later, raw.schema)

    def stops(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(catalog, "replace_table", stops)
        with pytest.raises(InterruptedError):
            maintenance.merge_latest(spark, batch, "in_parts", ids_per_part=10)
    assert {r.state for r in spark.table("in_parts").collect()} == {"A"}  # readers still see the old rows
    maintenance.merge_latest(spark, batch, "in_parts", ids_per_part=10)
    after = {r.part: r.folder for r in spark.table("in_parts_parts").collect()}
    assert {p for p in after if after[p] != before[p]} == {10, None}
    states = {r.incident_id: r.state for r in spark.table("in_parts").collect()}
    assert states == {-3: "A", 5: "A", 12: "B", 13: "B", 25: "A", None: "B"}


def test_year_by_year_fill_equals_panel_and_resumes(spark, monkeypatch):
    from incidentkit.plans import panel

    inc, states, victims = dedup_incidents(raw_frame(spark)), states_frame(spark), victim_frames(spark)
    summary = panel.state_year_summary(inc, victims)
    years, append = [2019, 2020, 2021, 2022], catalog.append_rows
    calls = []

    def stops_before_recording_2021(spark, rows, name):
        calls.append(name)
        if len(calls) == 6:
            raise InterruptedError
        append(spark, rows, name)

    monkeypatch.setattr(catalog, "append_rows", stops_before_recording_2021)
    with pytest.raises(InterruptedError):
        maintenance.fill_years_one_by_one(spark, summary, states, "fill_t", years)
    # The redo of 2021 adds nothing twice, and the summary isn't stored again.
    got = maintenance.fill_years_one_by_one(spark, summary.limit(0), states, "fill_t", years)
    assert _bag(got) == _bag(panel.state_year_panel(inc, states, victims))
    assert calls[6:] == ["fill_t", "fill_t_filled_years"] * 2


def test_year_by_year_fill_starts_over_for_other_years(spark):
    from incidentkit.plans import panel

    inc, states, victims = dedup_incidents(raw_frame(spark)), states_frame(spark), victim_frames(spark)
    summary = panel.state_year_summary(inc, victims)
    for years in ([2019, 2020], [2023], [2019, 2020, 2021, 2022]):
        got = maintenance.fill_years_one_by_one(spark, summary, states, "fill_other_t", years)
        assert _bag(got) == _bag(panel.state_year_panel(inc, states, victims, years))


def test_folder_jobs_store_and_publish(spark):
    folder = write_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")
    stored = jobs.state_year_panel(spark, folder)
    assert stored.count() == 13
    assert jobs.state_year_panel(spark, folder).count() == 13  # rerun replaces
    assert spark.table("state_year_panel_view").count() == 13
    assert jobs.dedup_incidents(spark, folder).count() == 7
    lookup = jobs.build_state_dimension(spark, folder)
    assert [r.state_id for r in lookup.orderBy("state_name").collect()] == [1, 2, 3]
    report = {r.analysis: r.n_rows for r in jobs.exploration_report(spark, folder).collect()}
    assert report["incidents"] == 7 and report["state_year_panel"] == 13


def test_staged_counts_table_is_replaced(spark):
    folder = sf_dir("sf0.001")
    first = jobs.city_share_staged(spark, folder).collect()
    second = jobs.city_share_staged(spark, folder).collect()
    assert first == second
    assert first == jobs.city_share_window(spark, folder).collect()
    total = spark.table("state_counts").agg(F.sum("number_incidents")).first()[0]
    assert total == jobs.incidents(spark, folder).count()


def test_refresh_redefines_the_published_view(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = write_folder(spark, root + "/before")
    # One more incident, in a state outside the lookup: one more panel row.
    extra = [(8, ts("2021-06-01 00:00:00"), "Elm", "Eden", "8 Bay St", 0, 1)]
    after = write_folder(spark, root + "/after", extra=extra)
    jobs.state_year_panel(spark, before)
    assert spark.table("state_year_panel_view").count() == 13
    refreshed = jobs.refresh_state_year_panel(spark, after)
    assert refreshed.count() == 14
    view = spark.table("state_year_panel_view")
    assert view.count() == 14
    assert view.where("state = 'Elm' AND year = 2021").count() == 1


def test_replacing_by_other_columns_returns_them(spark):
    catalog.replace_table(spark, spark.createDataFrame([(1,)], "a INT"), "reshaped")
    catalog.replace_table(spark, spark.createDataFrame([("x", 2)], "b STRING, c INT"), "reshaped")
    assert [tuple(r) for r in spark.table("reshaped").collect()] == [("x", 2)]
    assert spark.table("reshaped").columns == ["b", "c"]


def test_compacting_a_partitioned_table_keeps_its_partitions(spark):
    rows = spark.createDataFrame([(1, 2020), (1, 2020), (2, 2021)], "id INT, year INT")
    catalog.replace_table(spark, rows, "by_year", ["year"])
    compacted = maintenance.compact_table(spark, "by_year", ["id", "year"])
    assert sorted(map(tuple, compacted.collect())) == [(1, 2020), (2, 2021)]
    assert catalog.partition_columns(spark, "by_year") == ["year"]


def test_each_folder_of_reports_has_its_own_current_table(spark):
    jobs.upsert_latest_reports(spark, sf_dir("sf0.001"))
    merged = jobs.upsert_latest_reports(spark, sf_dir("odd"))
    ids = {r.incident_id for r in spark.read.parquet(sf_dir("odd") + "/incidents_raw.parquet").collect()}
    assert sorted(r.incident_id or -1 for r in merged.collect()) == sorted(i or -1 for i in ids)
