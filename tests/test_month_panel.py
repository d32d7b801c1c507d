"""The finer panels on hand-built rows, checked in plain Python, and the
yearly youth casualty totals checked against their own laws."""

from __future__ import annotations

import datetime as dt

from incidentkit import jobs
from incidentkit.plans import panel
from incidentkit.plans.incidents import dedup_incidents
from incidentkit.sources.schema import INCIDENTS_RAW_SCHEMA
from tests.conftest import sf_dir
from tests.fixtures import (
    NULL_STATE_ROW,
    RAW_ROWS,
    REPORTED,
    raw_frame,
    states_frame,
    victim_frames,
)

YEARS = [2019, 2020, 2021, 2022]
LOOKUP = {"Alder", "Birch", "Cedar"}


def test_month_panel_fills_every_empty_lookup_month(spark):
    raw = raw_frame(spark, extra=[NULL_STATE_ROW])
    got = panel.state_month_panel(
        dedup_incidents(raw), states_frame(spark), victim_frames(spark), YEARS
    ).collect()
    incidents = {r for r in RAW_ROWS + [NULL_STATE_ROW] if r[1] is not None and r[1].year in YEARS}
    observed = {}
    for _, ts, state, *_ in incidents:
        key = (state, dt.date(ts.year, ts.month, 1))
        observed[key] = observed.get(key, 0) + 1
    months = [dt.date(y, m, 1) for y in YEARS for m in range(1, 13)]
    zero_cells = {(s, m) for s in LOOKUP for m in months} - set(observed)

    rows = {(r.state, r.month): r for r in got}
    assert len(got) == len(rows) == len(observed) + len(zero_cells)
    for key, n in observed.items():
        assert rows[key].total_incidents == n
    for key in zero_cells:
        assert rows[key].total_incidents == 0 and rows[key].total_ti == 0
    # States outside the lookup and the NULL state appear only where observed.
    assert sum(1 for s, _ in rows if s not in LOOKUP) == sum(1 for s, _ in observed if s not in LOOKUP)


def test_victim_totals_by_year_add_up(spark):
    folder = sf_dir("sf0.01")
    rows = jobs.victim_totals_by_year(spark, folder).collect()
    assert sum(r.total_incidents for r in rows) == jobs.incidents(spark, folder).count()
    assert len({r.year for r in rows}) == len(rows)
    for r in rows:
        if r.total_killed:
            want = (r.children_killed + r.teens_killed) / r.total_killed
            assert abs(r.youth_killed_share - want) < 1e-12
        else:
            assert r.youth_killed_share is None


def test_city_year_panel_on_odd_rows(spark):
    # Made-up incidents: a NULL city, another state, a year outside the list
    # and a state spelled with other case, which is not the same state.
    rows = [
        (1, dt.datetime(2019, 5, 1), "Alder", "Ashby", None, 1, 2),
        (2, dt.datetime(2019, 6, 1), "Alder", "Ashby", None, None, 1),
        (3, dt.datetime(2021, 1, 1), "Alder", "Brook", None, 0, 0),
        (4, dt.datetime(2020, 1, 1), "Alder", None, None, 2, 0),
        (5, dt.datetime(2018, 1, 1), "Alder", "Crewe", None, 1, 1),
        (6, dt.datetime(2020, 1, 1), "Birch", "Ashby", None, 1, 1),
        (7, dt.datetime(2020, 1, 1), "alder", "Ashby", None, 1, 1),
    ]
    raw = spark.createDataFrame([r + (REPORTED,) for r in rows], INCIDENTS_RAW_SCHEMA)
    got = {
        (r.city, r.year): (r.total_incidents, r.total_killed, r.total_injured)
        for r in panel.city_year_panel(dedup_incidents(raw), "Alder", YEARS).collect()
    }
    want = {("Ashby", 2019): (2, 1, 3), ("Brook", 2021): (1, 0, 0), (None, 2020): (1, 2, 0)}
    for city in ["Ashby", "Brook"]:
        for year in YEARS:
            want.setdefault((city, year), (0, 0, 0))
    assert got == want
