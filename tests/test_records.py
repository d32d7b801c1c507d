"""Completed incidents, dossiers, vintages and outbreaks, recounted in plain Python."""

from __future__ import annotations

import calendar
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from incidentkit import jobs
from incidentkit.plans.incidents import SUMMARY_COLUMNS
from incidentkit.sources import catalog
from incidentkit.sources.files import read_incidents_raw, read_participants, read_states, read_victim_tables
from incidentkit.sources.schema import INCIDENT_COLUMNS, VICTIM_TABLES
from incidentkit.storage import migration
from tests.conftest import sf_dir

FIELDS = INCIDENT_COLUMNS[1:]
BOTH = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def _order(values):
    """Sorts ascending, NULL first, text by bytes."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values)


def _reports_by_id(spark, scale):
    found = defaultdict(list)
    for r in read_incidents_raw(spark, sf_dir(scale)).collect():
        found[r.incident_id].append(r)
    return found


@BOTH
def test_complete_incidents(spark, scale):
    people = defaultdict(list)
    for p in read_participants(spark, sf_dir(scale)).collect():
        people[p.incident_id].append(p.outcome)
    people.pop(None, None)
    names = {r.state_name for r in read_states(spark, sf_dir(scale)).collect()}
    first, states_of = {}, defaultdict(set)
    for key, reports in _reports_by_id(spark, scale).items():
        record = {}
        for c in FIELDS:
            valid = [r for r in reports if r[c] is not None and not (c.startswith("n_") and r[c] < 0)]
            record[c] = max(valid, key=lambda r: _order((r.reported_at, r[c])))[c] if valid else None
        first[key] = record
        if record["city"] is not None and record["state"] in names:
            states_of[record["city"]].add(record["state"])
    expected = {}
    for key, record in first.items():
        filled = []
        if record["state"] is None and len(states_of.get(record["city"], ())) == 1:
            (record["state"],) = states_of[record["city"]]
            filled.append("state")
        for c, outcome in (("n_killed", "killed"), ("n_injured", "injured")):
            if record[c] is None and key in people and None not in people[key]:
                record[c] = people[key].count(outcome)
                filled.append(c)
        expected[key] = (*record.values(), filled)
    rows = jobs.complete_incidents(spark, sf_dir(scale)).collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert any(r.filled_columns for r in rows)


@BOTH
def test_incident_dossiers(spark, scale):
    people = defaultdict(Counter)
    for p in read_participants(spark, sf_dir(scale)).collect():
        people[p.incident_id][p.age_group, p.outcome] += 1
    people.pop(None, None)
    victims = {name: defaultdict(int) for name in VICTIM_TABLES}
    for name, df in read_victim_tables(spark, sf_dir(scale)).items():
        for key, n in df.where("incident_id IS NOT NULL").collect():
            victims[name][key] += n or 0
    expected = {}
    for key, reports in _reports_by_id(spark, scale).items():
        distinct = sorted({(r.reported_at, *(r[c] for c in FIELDS)) for r in reports}, key=_order)
        persons = sorted(((*k, n) for k, n in people[key].items()), key=_order)
        expected[key] = (distinct, persons, *(victims[name].get(key) for name in VICTIM_TABLES))
    rows = jobs.incident_dossiers(spark, sf_dir(scale)).collect()
    assert len(rows) == len(expected)
    assert {r[0]: ([tuple(x) for x in r[1]], [tuple(x) for x in r[2]], *r[3:]) for r in rows} == expected


@BOTH
def test_panel_vintages(spark, scale):
    by_id = _reports_by_id(spark, scale)

    def month_end(r):
        y, m = r.reported_at.year, r.reported_at.month
        return date(y, m, calendar.monthrange(y, m)[1])

    expected = defaultdict(lambda: [0, 0, 0])
    for vintage in {month_end(r) for reports in by_id.values() for r in reports}:
        for reports in by_id.values():
            known = [r for r in reports if month_end(r) <= vintage]
            if known:
                now = max(known, key=lambda r: _order((r.reported_at, *(r[c] for c in FIELDS))))
                cell = expected[vintage, now.state, now.incident_ts and now.incident_ts.year]
                for i, n in enumerate((1, now.n_killed or 0, now.n_injured or 0)):
                    cell[i] += n
    rows = jobs.panel_vintages(spark, sf_dir(scale)).collect()
    assert len(rows) == len(expected)
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected


@BOTH
def test_city_outbreaks(spark, scale):
    cities, all_days = defaultdict(Counter), Counter()
    for reports in _reports_by_id(spark, scale).values():
        places = [(r.reported_at, r.incident_ts and r.incident_ts.date(), r.state, r.city) for r in reports]
        _, day, state, city = max(places, key=_order)
        if None not in (day, state, city):
            cities[state, city][day] += 1
            all_days[day] += 1
    total = sum(all_days.values())
    expected = {}
    for place, days in cities.items():
        best = None
        for first in days:
            observed = everywhere = 0
            for length in range(30):
                last = first + timedelta(length)
                observed += days[last]
                everywhere += all_days[last]
                usual = everywhere * sum(days.values()) / total
                if observed >= 2 and observed > usual:
                    rest = total - observed
                    strength = observed * math.log(observed / usual) + rest * math.log(rest / (total - usual))
                    rank = (round(strength, 9), -length, -first.toordinal())
                    best = max(best or (rank,), (rank, first, last, observed))
        if best:
            expected[place] = (best[1], best[2], best[3], best[0][0])
    rows = jobs.city_outbreaks(spark, sf_dir(scale)).collect()
    assert {(r.state, r.city): (r.first_day, r.last_day, r.observed, round(r.strength, 9)) for r in rows} == expected
    assert len(rows) == len(expected)


@BOTH
def test_migration_replaces_columns_under_the_same_name(spark, scale, monkeypatch):
    raw, table = read_incidents_raw(spark, sf_dir(scale)), f"reports_{scale.replace('.', '_')}"
    migration.publish_by_year(spark, raw, table)

    def stops(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(catalog, "publish_files", stops)
        with pytest.raises(InterruptedError):
            migration.migrate_reports(spark, table)
    assert spark.table(table).columns == [*raw.columns, "incident_year"]
    assert spark.table(table).count() == raw.count()
    expected = defaultdict(list)
    for r in raw.collect():
        expected[tuple(r[c] for c in INCIDENT_COLUMNS)].append(r.reported_at)
    for _ in range(2):  # the second run changes nothing
        rows = migration.migrate_reports(spark, table).collect()
        assert len(rows) == len(expected)
        for r in rows:
            times = expected[tuple(r[c] for c in INCIDENT_COLUMNS)]
            known = [t for t in times if t is not None]
            assert r.incident_date == (r.incident_ts and r.incident_ts.date())
            assert tuple(r)[-3:] == (len(times), min(known, default=None), max(known, default=None))
    assert spark.table(table).columns == [*SUMMARY_COLUMNS, "incident_year"]
    plan = spark.table(table).where("incident_year = 2020")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(incident_year" in plan
