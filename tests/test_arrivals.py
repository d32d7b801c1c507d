"""What was known on a day, the seasons and derived victim counts, recounted in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from incidentkit import jobs
from incidentkit.functions.statistics import chi_square_tail
from incidentkit.sources.files import read_incidents_raw, read_participants, read_population, read_states, read_victim_tables
from incidentkit.sources.schema import INCIDENT_COLUMNS, VICTIM_TABLES
from tests.conftest import sf_dir

DAY = dt.date(2022, 7, 7)
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_nowcast(spark, scale):
    dates, received = {}, {}
    for r in read_incidents_raw(spark, sf_dir(scale)).collect():
        received[r.incident_id] = min(received.get(r.incident_id, r.reported_at), r.reported_at)
        if r.incident_ts:
            dates[r.incident_id] = min(dates.get(r.incident_id, r.incident_ts.date()), r.incident_ts.date())
    ages = {i: (DAY - d).days for i, d in dates.items() if d <= DAY}
    delays = {i: max(0, (received[i].date() - dates[i]).days) for i in ages}
    known = Counter((ages[i], delays[i]) for i in ages if delays[i] <= ages[i])
    longest = max(d for _, d in known)
    chance, chances = 1.0, {}
    for k in range(max(ages.values()), -1, -1):
        chances[k] = chance
        if 0 < k <= longest:
            here = sum(n for (a, d), n in known.items() if a >= k and d == k)
            upto = sum(n for (a, d), n in known.items() if a >= k and d <= k)
            chance *= 1 - (here / upto if here else 0)
    months = defaultdict(lambda: [0, 0.0, 0])
    for i, age in ages.items():
        row = months[dates[i].replace(day=1)]
        row[2] += 1
        if delays[i] <= age:
            row[0] += 1
            row[1] = None if row[1] is None or not chances[age] else row[1] + 1 / chances[age]
    rows = jobs.nowcast_incidents(spark, sf_dir(scale)).collect()
    assert {r.month for r in rows} == months.keys() and len(rows) == len(months)
    for r in rows:
        assert (r.n_known, r.n_final) == (months[r.month][0], months[r.month][2])
        assert r.estimate == (None if months[r.month][1] is None else pytest.approx(months[r.month][1]))
        assert r.estimate is None or r.estimate >= r.n_known - 1e-9


@SCALES
def test_changes_bring_the_old_reports_up_to_date(spark, scale):
    order = lambda r: tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in (r.reported_at, *(r[c] for c in INCIDENT_COLUMNS[1:])))
    old, new = {}, {}
    for r in read_incidents_raw(spark, sf_dir(scale)).collect():
        for state, counts in ((new, True), (old, r.reported_at.date() <= DAY)):
            if counts and (r.incident_id not in state or order(r) > order(state[r.incident_id])):
                state[r.incident_id] = r
    details = lambda r: tuple(r[c] for c in INCIDENT_COLUMNS[1:])
    rows = jobs.changes_since_snapshot(spark, sf_dir(scale)).collect()
    state = {i: details(r) for i, r in old.items()}
    for r in rows:
        assert r.change == ("revised" if r.incident_id in old else "added")
        before = old.get(r.incident_id)
        assert r.changed_columns == ([c for c in INCIDENT_COLUMNS[1:] if before[c] != r[c]] if before else [])
        assert before is None or r.changed_columns
        assert r.reported_at == new[r.incident_id].reported_at
        state[r.incident_id] = details(r)
    assert len(rows) == len({r.incident_id for r in rows}) and state == {i: details(r) for i, r in new.items()}


def test_chi_square_tail(spark):
    # Upper tails from printed tables: value, degrees, probability.
    table = [(3.841459, 1, 0.05), (6.634897, 1, 0.01), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (9.487729, 4, 0.05), (11.070498, 5, 0.05),
             (12.591587, 6, 0.05), (14.067140, 7, 0.05), (15.507313, 8, 0.05), (16.918978, 9, 0.05), (18.307038, 10, 0.05),
             (19.675138, 11, 0.05), (24.724970, 11, 0.01), (0.0, 11, 1.0), (5000.0, 11, 0.0), (0.0, 1, 1.0)]
    rows = spark.createDataFrame([*table, (1.0, 0, None)], "value double, degrees int, p double")
    for r in rows.withColumn("found", chi_square_tail(F.col("value"), F.col("degrees"))).collect():
        assert r.found == (None if r.p is None else pytest.approx(r.p, abs=1e-6))


@SCALES
def test_seasonality(spark, scale):
    years = (2019, 2020, 2021, 2022)
    distinct = {tuple(r[c] for c in INCIDENT_COLUMNS) for r in read_incidents_raw(spark, sf_dir(scale)).collect()}
    found = [(r[2], r[1].date()) for r in distinct if r[1] and r[1].year in years]
    first, last = min(d for _, d in found), max(d for _, d in found)
    days = Counter((d.year, d.month) for d in (first + dt.timedelta(i) for i in range((last - first).days + 1)) if d.year in years)
    rows = {r.state: r for r in jobs.seasonality_test(spark, sf_dir(scale)).collect()}
    assert rows.keys() == {s for s, _ in found if s is not None}
    for state, r in rows.items():
        own = [d for s, d in found if s == state]
        expected = defaultdict(float)
        for year, n in Counter(d.year for d in own).items():
            whole = sum(k for (y, _), k in days.items() if y == year)
            for (y, month), k in days.items():
                expected[month] += n * k / whole if y == year else 0
        observed = Counter(d.month for d in own)
        chi = sum((observed[m] - e) ** 2 / e for m, e in expected.items() if e)
        assert r.number_incidents == len(own) and r.chi_square == pytest.approx(chi)
        assert r.degrees_of_freedom == sum(e > 0 for e in expected.values()) - 1 and 0 <= r.p_value <= 1 + 1e-6


@SCALES
def test_victims_derived_and_reconciled(spark, scale):
    names = {(age, outcome): name for name, (age, outcome, _, _) in VICTIM_TABLES.items()}
    persons = Counter(
        (names[p.age_group, p.outcome], p.incident_id)
        for p in read_participants(spark, sf_dir(scale)).collect() if (p.age_group, p.outcome) in names
    )
    received, n_rows = Counter(), Counter()
    for name, df in read_victim_tables(spark, sf_dir(scale)).items():
        for r in df.collect():
            received[name, r.incident_id] += r[1] or 0
            n_rows[name, r.incident_id] += 1
    want = {
        (*key, n_rows[key], received[key], persons[key], received[key] - persons[key])
        for key in n_rows.keys() | persons.keys() if received[key] != persons[key]
    }
    rows = [tuple(r) for r in jobs.reconcile_victim_tables(spark, sf_dir(scale)).collect()]
    assert len(rows) == len(want) and set(rows) == want
    for _ in range(2):  # a rerun replaces the tables
        derived = jobs.derive_victim_tables(spark, sf_dir(scale))
        assert Counter((names[r.age_group, r.outcome], r.incident_id) for r in derived.collect()) == Counter(persons.keys())
        for name, (_, _, column, _) in VICTIM_TABLES.items():
            table = spark.table(f"derived_{name}")
            assert table.columns == ["incident_id", column]
            assert {r.incident_id: r[1] for r in table.collect()} == {i: n for (s, i), n in persons.items() if s == name}


@SCALES
def test_rates_per_resident(spark, scale):
    sums = defaultdict(lambda: [0, 0, 0])
    for row in {tuple(r[c] for c in INCIDENT_COLUMNS) for r in read_incidents_raw(spark, sf_dir(scale)).collect()}:
        own = sums[row[2], row[1] and row[1].year]
        for i, n in enumerate((1, row[5], row[6])):
            own[i] += n or 0
    residents = {r.state_name: r.population for r in read_population(spark, sf_dir(scale)).collect()}
    rows = jobs.state_casualty_rates(spark, sf_dir(scale)).collect()
    assert {(r.state_name, r.year) for r in rows} == {(s, y) for s in residents for y in (2019, 2020, 2021, 2022)}
    assert len(rows) == 4 * len(residents)
    for r in rows:
        want = sums[r.state_name, r.year]
        assert r.population == residents[r.state_name] and list(r[3:6]) == want
        assert list(r[6:]) == [pytest.approx(n * 100_000 / r.population) if r.population else None for n in want]


@SCALES
def test_seasonal_adjustment(spark, scale):
    months = [dt.date(y, m, 1) for y in range(2019, 2023) for m in range(1, 13)]
    counts = Counter()
    for row in {tuple(r[c] for c in INCIDENT_COLUMNS) for r in read_incidents_raw(spark, sf_dir(scale)).collect()}:
        if row[1]:
            month = row[1].date().replace(day=1)
            counts[None, month] += 1
            if row[2] is not None:
                counts[row[2], month] += 1
    rows = {(r.state_name, r.month): r for r in jobs.seasonally_adjusted_incidents(spark, sf_dir(scale)).collect()}
    names = {r.state_name for r in read_states(spark, sf_dir(scale)).collect()} | {None}
    assert rows.keys() == {(s, m) for s in names for m in months}
    about = lambda x: None if x is None else pytest.approx(x)
    for name in names:
        n = [counts[name, m] for m in months]
        trend = [(sum(n[i - 5 : i + 6]) + (n[i - 6] + n[i + 6]) / 2) / 12 if 6 <= i < len(n) - 6 else None for i in range(len(n))]
        quotients = []
        for k in range(12):
            own = [i for i in range(k, len(n), 12) if trend[i] is not None]
            below = sum(trend[i] for i in own)
            quotients.append(sum(n[i] for i in own) / below if below else None)
        defined = None not in quotients and any(quotients)
        for i, month in enumerate(months):
            seasonal = quotients[i % 12] / (sum(quotients) / 12) if defined else None
            r = rows[name, month]
            assert (r.number_incidents, r.trend, r.seasonal) == (n[i], about(trend[i]), about(seasonal))
            assert r.adjusted == about(n[i] / seasonal if seasonal else None)
