"""The panel against a plain enumeration of every joined row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from incidentkit import jobs
from incidentkit.sources.schema import DEFAULT_YEARS, INCIDENT_COLUMNS, PANEL_COLUMNS
from tests.conftest import sf_dir

VICTIMS = [("children_killed", "n_killed"), ("children_injured", "n_injured"), ("teens_killed", "n_killed"), ("teens_injured", "n_injured")]


def table(scale: str, name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir(scale)}/{name}.parquet").to_pylist()


def enumerated(scale: str, period=lambda day: day and day.year, once: bool = False) -> dict[tuple, list]:
    """Measures by state and period.

    A repeated victim id repeats the incident, or with ``once`` only adds to its victims.
    """
    by_id = []
    for name, column in VICTIMS:
        rows = defaultdict(list)
        for r in table(scale, name):
            rows[r["incident_id"]].append(r[column] or 0)
        by_id.append(rows)
    sums: dict[tuple, list] = {}
    incidents = {tuple(r[c] for c in INCIDENT_COLUMNS) for r in table(scale, "incidents_raw")}
    for row in incidents:
        incident = dict(zip(INCIDENT_COLUMNS, row))
        key, day, state = incident["incident_id"], incident["incident_ts"], incident["state"]
        killed, injured = incident["n_killed"], incident["n_injured"]
        total = sums.setdefault((state, period(day)), [0, None, None, 0, 0, 0, 0])
        matches = [rows.get(key) or [0] if key is not None else [0] for rows in by_id]
        if once:
            matches = [[sum(counts)] for counts in matches]
        for victims in product(*matches):
            total[0] += 1
            for i, n in ((1, killed), (2, injured)):
                if n is not None:
                    total[i] = (total[i] or 0) + n
            for i, n in enumerate(victims, 3):
                total[i] += n
    return sums


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_and_panel_match_every_joined_row(spark, scale):
    want = enumerated(scale)
    summary = jobs.state_year_summary(spark, sf_dir(scale))
    assert summary.columns == PANEL_COLUMNS
    assert {(r[0], r[1]): list(r[2:]) for r in summary.collect()} == want
    panel = {(r[0], r[1]): list(r[2:]) for r in jobs.state_year_panel(spark, sf_dir(scale)).collect()}
    for year in DEFAULT_YEARS:
        seen = {state for state, y in want if y == year}
        names = {r["state_name"] for r in table(scale, "states")}
        for name in set() if None in seen else names - seen:
            want[(name, year)] = [0] * 7
    assert panel == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summaries_that_count_victims_once(spark, scale):
    want = enumerated(scale, once=True)
    summary = jobs.state_year_summary_preaggregated(spark, sf_dir(scale))
    assert summary.columns == PANEL_COLUMNS
    assert {(r[0], r[1]): list(r[2:]) for r in summary.collect()} == want
    by_year = defaultdict(lambda: [None] * 7)
    for (_, year), measures in want.items():
        by_year[year] = [a if b is None else b + (a or 0) for a, b in zip(by_year[year], measures)]
    rows = jobs.victim_totals_by_year(spark, sf_dir(scale)).collect()
    assert len(rows) == len(by_year) and {r[0]: list(r[1:8]) for r in rows} == by_year
    for r in rows:
        for part, whole, share in ((4, 2, 8), (5, 3, 9)):
            assert r[share] == (pytest.approx((r[part] + r[part + 2]) / r[whole]) if r[whole] else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_month_panel_matches_every_incident(spark, scale):
    found = enumerated(scale, lambda day: day and day.date().replace(day=1), once=True)
    want = {key: measures for key, measures in found.items() if key[1] and key[1].year in DEFAULT_YEARS}
    for name, year, month in product({r["state_name"] for r in table(scale, "states")}, DEFAULT_YEARS, range(1, 13)):
        want.setdefault((name, dt.date(year, month, 1)), [0] * 7)
    rows = jobs.state_month_panel(spark, sf_dir(scale)).collect()
    assert len(rows) == len(want) and {(r[0], r[1]): list(r[2:]) for r in rows} == want


def test_queries_over_the_panel_agree_with_its_rows(spark):
    folder = sf_dir("sf0.001")
    panel = [r.asDict() for r in jobs.state_year_panel(spark, folder).collect()]
    totals = {r["year"]: r["total_incidents"] for r in jobs.panel_year_totals(spark, folder).collect()}
    for year, total in totals.items():
        if year is not None:
            assert total == sum(r["total_incidents"] for r in panel if r["year"] == year)
    by_year = jobs.zero_fill_year_by_year(spark, folder)
    assert sorted(map(str, by_year.collect())) == sorted(map(str, jobs.publish_panel_view(spark, folder).collect()))
