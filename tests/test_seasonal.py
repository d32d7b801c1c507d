"""Monthly series: a brute-force recount, the anomaly score recomputed in
plain Python, a planted spike, and forecasts checked on held-out months."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from incidentkit import jobs
from incidentkit.plans import seasonal
from incidentkit.plans.dimensions import resolve_state_names
from incidentkit.sources.files import read_states
from incidentkit.sources.schema import INCIDENTS_RAW_SCHEMA
from tests.conftest import sf_dir
from tests.fixtures import REPORTED, states_frame


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.month - 1 + k
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def _frame(spark, counts):
    """Incidents from ``{(state, month_start): n}``, spread over days 1-28."""
    rows, next_id = [], 1
    for (state, month), n in counts.items():
        for i in range(n):
            day = dt.datetime(month.year, month.month, 1 + i % 28)
            rows.append((next_id, day, state, "Ashby", None, 0, 1, REPORTED))
            next_id += 1
    return spark.createDataFrame(rows, INCIDENTS_RAW_SCHEMA)


# A seasonal shape with mean 1 over the year.
_SHAPE = [0.6, 0.6, 0.8, 0.9, 1.1, 1.3, 1.5, 1.4, 1.1, 0.9, 0.9, 0.9]


def _seasonal_counts(state, level, start, months, spike=None):
    out = {}
    for k in range(months):
        month = _add_months(start, k)
        out[(state, month)] = round(level * _SHAPE[month.month - 1])
    if spike:
        out[(state, spike[0])] = spike[1]
    return out


def test_series_recount_with_zero_months(spark):
    folder = sf_dir("sf0.01")
    states = read_states(spark, folder)
    inc = jobs.incidents(spark, folder)
    got = {
        (r.state, r.month): r.n_incidents
        for r in seasonal.state_month_counts(states, inc).collect()
    }
    rows = resolve_state_names(states, inc.select("state", "incident_ts")).collect()
    dated = [r for r in rows if r.incident_ts is not None and r.state_name is not None]
    first = min(r.incident_ts.date() for r in dated)
    last = max(r.incident_ts.date() for r in dated)
    lo = first.replace(day=1) if first.day == 1 else _add_months(first.replace(day=1), 1)
    end_of_last = _add_months(last.replace(day=1), 1) - dt.timedelta(days=1)
    hi = last.replace(day=1) if last == end_of_last else _add_months(last.replace(day=1), -1)
    counts = defaultdict(int)
    for r in dated:
        counts[(r.state_name, r.incident_ts.date().replace(day=1))] += 1
    expected = {}
    for state in {s for s, _ in counts}:
        months = [m for s, m in counts if s == state]
        start, stop = max(min(months), lo), hi  # quiet last months count as 0
        month = start
        while month <= stop:
            expected[(state, month)] = counts.get((state, month), 0)
            month = _add_months(month, 1)
    assert got == expected
    assert any(v == 0 for v in got.values())


def test_anomaly_scores_match_a_plain_recomputation(spark):
    folder = sf_dir("sf0.01")
    states = read_states(spark, folder)
    inc = jobs.incidents(spark, folder)
    series = [(r.state, r.month, r.n_incidents) for r in seasonal.state_month_counts(states, inc).collect()]
    by_year = defaultdict(list)
    for state, month, n in series:
        by_year[(state, month.year)].append(n)
    ratio = {}
    for state, month, n in series:
        ys = by_year[(state, month.year)]
        level = sum(ys) / len(ys)
        ratio[(state, month)] = n / level if level > 0 else None
    by_calendar = defaultdict(list)
    for (state, month), r in ratio.items():
        if r is not None:
            by_calendar[(state, month.month)].append((month.year, r))
    expected = {}
    for state, month, n in series:
        ys = by_year[(state, month.year)]
        if len(ys) < 2:
            expected[(state, month.year, month.month)] = (None, False)
            continue
        level_loo = (sum(ys) - n) / (len(ys) - 1)
        others = [r for y, r in by_calendar[(state, month.month)] if y != month.year]
        season = sum(others) / len(others) if others else 1.0
        e = level_loo * season
        z = (n - e) / math.sqrt(max(e, 1.0))
        expected[(state, month.year, month.month)] = (round(z, 3), z >= 3.0 and n >= 5)
    got = {
        (r.state, r.year, r.month): (r.z_score, r.is_anomalous)
        for r in jobs.anomalous_state_months(spark, folder).collect()
    }
    assert got.keys() == expected.keys()
    for key, (z, flag) in expected.items():
        gz, gflag = got[key]
        if z is None:
            assert gz is None and gflag is False, key
        else:
            assert abs(gz - z) <= 2e-3, key
            if abs(z - 3.0) > 2e-3:
                assert gflag == flag, key


def test_planted_spike_is_the_only_flag(spark):
    start = dt.date(2019, 1, 1)
    counts = _seasonal_counts("Alder", 40, start, 36, spike=(dt.date(2020, 3, 1), 90))
    counts.update(_seasonal_counts("Birch", 20, start, 36))
    rows = seasonal.anomalous_state_months(states_frame(spark), _frame(spark, counts)).collect()
    flagged = [(r.state, r.year, r.month) for r in rows if r.is_anomalous]
    assert flagged == [("Alder", 2020, 3)]
    # the built rows end on 28 December, so that partial month is left out
    assert len(rows) == 70
    assert max((r.year, r.month) for r in rows) == (2021, 11)


def test_forecast_is_exact_on_a_seasonal_series(spark):
    start = dt.date(2019, 1, 1)
    counts = _seasonal_counts("Alder", 50, start, 42)
    inc = _frame(spark, counts)
    got = seasonal.forecast_monthly_incidents(
        states_frame(spark), inc, horizon=6, before=dt.date(2022, 1, 1)
    ).collect()
    assert [r.horizon for r in got] == [1, 2, 3, 4, 5, 6]
    for r in got:
        actual = counts[("Alder", r.month)]
        assert r.month == _add_months(dt.date(2022, 1, 1), r.horizon - 1)
        assert abs(r.forecast_incidents - actual) <= 1.0, r


def test_held_out_forecast_beats_the_flat_mean(spark):
    folder = sf_dir("sf0.1")
    states = read_states(spark, folder)
    inc = jobs.incidents(spark, folder)
    cutoff = dt.date(2022, 1, 1)
    forecast = {
        (r.state, r.month): r.forecast_incidents
        for r in seasonal.forecast_monthly_incidents(states, inc, 6, 12, before=cutoff).collect()
    }
    series = [(r.state, r.month, r.n_incidents) for r in seasonal.state_month_counts(states, inc).collect()]
    actual = {(s, m): n for s, m, n in series}
    history = defaultdict(list)
    for s, m, n in sorted(series, key=lambda t: t[1]):
        if m < cutoff:
            history[s].append(n)
    model_error = flat_error = 0.0
    for (state, month), value in forecast.items():
        truth = actual.get((state, month), 0)
        flat = sum(history[state][-12:]) / len(history[state][-12:])
        model_error += abs(value - truth)
        flat_error += abs(flat - truth)
    assert model_error < flat_error
