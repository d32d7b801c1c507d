"""Versions of incidents and near repeats, recounted in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from incidentkit import jobs
from incidentkit.plans.repeats import near_repeat_clustering
from incidentkit.sources.files import read_incidents_raw
from tests.conftest import sf_dir

FIELDS = ["incident_ts", "state", "city", "address", "n_killed", "n_injured"]


def _nulls_first(values):
    return tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in values)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revision_history(spark, scale):
    first = {}
    for r in read_incidents_raw(spark, sf_dir(scale)).collect():
        key = (r.incident_id, *(r[f] for f in FIELDS))
        first[key] = min(first.get(key, r.reported_at), r.reported_at)
    per_id = defaultdict(list)
    for (incident_id, *values), at in first.items():
        per_id[incident_id].append((at, values))
    expected = {}
    for incident_id, versions in per_id.items():
        versions.sort(key=lambda v: (v[0], _nulls_first(v[1])))
        for i, (at, values) in enumerate(versions):
            changed = [f for f, new, old in zip(FIELDS, values, versions[i - 1][1]) if new != old] if i else []
            expected[incident_id, i + 1] = (at, *values, changed)
    rows = jobs.revision_history(spark, sf_dir(scale)).collect()
    assert len(rows) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == expected
    assert any(r.changed_columns for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_repeats(spark, scale):
    latest = {}
    for r in read_incidents_raw(spark, sf_dir(scale)).collect():
        day = r.incident_ts and r.incident_ts.date()
        order = _nulls_first((r.reported_at, day, r.state, r.city))
        latest[r.incident_id] = max(latest.get(r.incident_id, (order, day, r.state, r.city)), (order, day, r.state, r.city), key=lambda x: x[0])
    known = [i for i, x in latest.items() if i is not None and None not in x[1:]]
    kept = sorted(known)[:1500]  # enough, and few enough to pair in Python
    found = [latest[i][1:] for i in kept]
    reports = read_incidents_raw(spark, sf_dir(scale))
    reports = reports.where(reports.incident_id.isin(kept))
    every, local = Counter(), Counter()
    for (a, *here), (b, *there) in combinations(found, 2):
        every[abs((a - b).days)] += 1
        local[abs((a - b).days)] += here == there
    chance = sum(local.values()) / sum(every.values())
    rows = {r.gap_days: r for r in near_repeat_clustering(reports).collect()}
    assert sorted(rows) == list(range(31))
    for gap, r in rows.items():
        assert (r.all_pairs, r.local_pairs) == (every[gap], local[gap])
        assert r.expected_pairs == pytest.approx(every[gap] * chance)
        assert r.ratio == (pytest.approx(local[gap] / (every[gap] * chance)) if every[gap] * chance else None)


def test_near_repeats_without_incidents(spark):
    none = read_incidents_raw(spark, sf_dir("sf0.001")).where("false")
    assert {tuple(r)[1:] for r in near_repeat_clustering(none).collect()} == {(0, 0, 0.0, None)}
