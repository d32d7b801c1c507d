"""Estimates within their error bounds, samples within theirs, and link
groups against a brute-force union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from incidentkit import jobs
from incidentkit.plans import approx, links, quality
from incidentkit.plans.incidents import dedup_incidents
from tests.conftest import sf_dir
from tests.fixtures import raw_frame, ts


def test_distinct_estimates_within_bounds(spark):
    folder = sf_dir("sf0.01")
    inc = jobs.incidents(spark, folder)
    exact = {
        r.state: r.n
        for r in inc.groupBy("state").agg(F.countDistinct("city").alias("n")).collect()
    }
    for r in jobs.approx_distinct_cities_by_state(spark, folder).collect():
        assert abs(r.n_cities_estimate - exact[r.state]) <= 0.05 * exact[r.state]
    raw = jobs.read_incidents_raw(spark, folder)
    exact_ids = {
        r.year: r.n
        for r in raw.groupBy(F.year("incident_ts").alias("year"))
        .agg(F.countDistinct("incident_id").alias("n"))
        .collect()
    }
    for r in jobs.approx_distinct_incidents_by_year(spark, folder).collect():
        assert abs(r.n_ids_estimate - exact_ids[r.year]) <= 0.02 * exact_ids[r.year]


def test_quantiles_within_rank_error(spark):
    folder = sf_dir("sf0.01")
    inc = jobs.incidents(spark, folder)
    shot = inc.where("n_killed IS NOT NULL AND n_injured IS NOT NULL").select(
        "state", (F.col("n_killed") + F.col("n_injured")).alias("s")
    )
    values: dict = {}
    for r in shot.collect():
        values.setdefault(r.state, []).append(r.s)
    for r in jobs.approx_casualty_quantiles_by_state(spark, folder).collect():
        vals = sorted(values[r.state])
        n = len(vals)
        assert r.n_incidents == n
        for q, got in ((0.5, r.median_shot), (0.9, r.p90_shot)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_cities_threshold(spark):
    folder = sf_dir("sf0.01")
    inc = jobs.incidents(spark, folder)
    n = inc.count()
    counts = {
        (r.state, r.city): r.c
        for r in inc.where("state IS NOT NULL AND city IS NOT NULL")
        .groupBy("state", "city")
        .agg(F.count("*").alias("c"))
        .collect()
    }
    got = {(r.state, r.city): r.count_estimate for r in jobs.approx_top_cities(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_sample_size_per_state(spark):
    folder = sf_dir("sf0.01")
    inc = jobs.incidents(spark, folder)
    sizes = {r.state: r.c for r in inc.groupBy("state").agg(F.count("*").alias("c")).collect()}
    sample = approx.stratified_sample_by_state(inc, 0.1)
    kept = {r.state: r.c for r in sample.groupBy("state").agg(F.count("*").alias("c")).collect()}
    for state, n in sizes.items():
        k = kept.get(state, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert sample.count() == sample.distinct().count()
    assert sample.collect() == approx.stratified_sample_by_state(inc, 0.1).collect()


def _brute_groups(rows):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_loc: dict = {}
    for inc_id, t, state, city, address in rows:
        find(inc_id)
        if t is None or state is None or city is None or address is None:
            continue
        by_loc.setdefault((t.date(), state, city, address), []).append(inc_id)
    for ids in by_loc.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_link_groups_chain(spark):
    # a made-up chain 10-11-12-13 linked through alternating addresses, plus a loner
    rows = [
        (10, ts("2020-01-01 10:00:00"), "S", "c", "a1", 1, 0),
        (11, ts("2020-01-01 00:00:00"), "S", "c", "a1", 1, 0),
        (11, ts("2020-01-02 00:00:00"), "S", "c", "a2", 1, 0),
        (12, ts("2020-01-02 00:00:00"), "S", "c", "a2", 1, 0),
        (12, ts("2020-01-03 00:00:00"), "S", "c", "a3", 1, 0),
        (13, ts("2020-01-03 00:00:00"), "S", "c", "a3", 1, 0),
        (14, ts("2020-01-03 00:00:00"), "S", "c", None, 1, 0),
        (15, None, "S", "c", "a3", 1, 0),
    ]
    df = spark.createDataFrame([r + (ts("2021-01-01 00:00:00"),) for r in rows], raw_frame(spark).schema)
    got = {r.incident_id: (r.group_id, r.group_size) for r in links.incident_link_groups(dedup_incidents(df)).collect()}
    assert got == _brute_groups([r[:5] for r in rows])
    assert got[13] == (10, 4) and got[14] == (14, 1)


def test_link_groups_match_brute_force_on_data(spark):
    inc = jobs.incidents(spark, sf_dir("odd"))
    got = {r.incident_id: (r.group_id, r.group_size) for r in links.incident_link_groups(inc).collect()}
    rows = [tuple(r) for r in inc.select("incident_id", "incident_ts", "state", "city", "address").collect()]
    assert got == _brute_groups(rows)


def test_near_duplicates_name_changed_columns(spark):
    inc = dedup_incidents(raw_frame(spark))
    got = [tuple(r) for r in quality.near_duplicate_reports(inc).collect()]
    assert got == [(5, 2, ["address"])]


def test_null_profile_counts(spark):
    raw = raw_frame(spark)
    got = {r.column_name: (r.n_rows, r.n_null) for r in quality.column_null_profile(raw).collect()}
    assert got["address"] == (10, 2) and got["n_killed"] == (10, 1) and got["state"] == (10, 0)
    empty = quality.column_null_profile(raw.limit(0)).collect()
    assert all(r.null_fraction is None and r.n_rows == 0 for r in empty)


def test_links_that_are_stars_need_no_round(spark):
    from incidentkit.operators.components import connected_components

    links = spark.createDataFrame([(i, i % 7) for i in range(200)] + [(None, 3), (5, None)], "a long, b long")
    spark.sparkContext.setJobGroup("stars", "components of stars")
    components = connected_components(links)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stars")) < 10
    assert {r.node: r.component for r in components.collect()} == {i: i % 7 for i in range(200)}


def test_components_of_a_chain_that_starts_at_its_smallest_id(spark):
    from incidentkit.operators.components import connected_components

    chain = [1, *range(500, 1, -1)]
    links = spark.createDataFrame([*zip(chain, chain[1:]), (900, 901), (950, 950)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in chain} | {900: 900, 901: 900}
