"""Data-quality plans on hand-built rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from incidentkit.plans import quality
from incidentkit.plans.incidents import dedup_incidents
from incidentkit.sources.schema import INCIDENTS_RAW_SCHEMA
from tests.fixtures import REPORTED

# Made-up places and incidents: a location with two ids, one with a single id
# reported twice, one whose second row has a NULL id, and NULL location parts.
ROWS = [
    (1, dt.datetime(2020, 1, 5), "Alder", "Ashby", "1 Elm St", 0, 1),
    (2, dt.datetime(2021, 3, 9, 23, 59), "Alder", "Ashby", "1 Elm St", 1, 0),
    (3, dt.datetime(2020, 6, 1), "Alder", "Ashby", "2 Oak St", 0, 2),
    (3, dt.datetime(2020, 6, 1), "Alder", "Ashby", "2 Oak St", 0, 3),
    (4, dt.datetime(2019, 2, 2), "Birch", "Brook", "9 Yew Rd", 0, 0),
    (None, dt.datetime(2018, 1, 1), "Birch", "Brook", "9 Yew Rd", 0, 0),
    (5, dt.datetime(2022, 4, 4), "Birch", "Brook", "9 Yew Rd", 2, 0),
    (6, None, "Birch", "Brook", "9 Yew Rd", 0, 0),
    (7, dt.datetime(2020, 1, 1), None, "Brook", "9 Yew Rd", 0, 0),
    (8, dt.datetime(2020, 1, 2), None, "Brook", "9 Yew Rd", 0, 0),
    (9, dt.datetime(2020, 1, 3), "Cedar", None, None, 0, 0),
]


def _expected():
    groups = defaultdict(lambda: {"ids": set(), "dates": []})
    for inc_id, ts, state, city, address, _, _ in set(ROWS):
        if state is None or city is None or address is None:
            continue
        g = groups[(state, city, address)]
        if inc_id is not None:
            g["ids"].add(inc_id)
        if ts is not None:
            g["dates"].append(ts.date())
    out = {}
    for key, g in groups.items():
        if len(g["ids"]) >= 2:
            dates = g["dates"]
            out[key] = (len(g["ids"]), min(dates, default=None), max(dates, default=None))
    return out


def test_repeat_locations_counts_distinct_ids(spark):
    raw = spark.createDataFrame([r + (REPORTED,) for r in ROWS], INCIDENTS_RAW_SCHEMA)
    got = {
        (r.state, r.city, r.address): (r.n_incidents, r.first_date, r.last_date)
        for r in quality.repeat_locations(dedup_incidents(raw)).collect()
    }
    assert got == _expected()
    # The NULL-id row adds no incident but its date is the group's first.
    assert got[("Birch", "Brook", "9 Yew Rd")] == (3, dt.date(2018, 1, 1), dt.date(2022, 4, 4))
    assert ("Alder", "Ashby", "2 Oak St") not in got


def test_orphans_are_found_in_parts_of_bounded_size(spark, capsys):
    reports = spark.range(0, 4000).select((F.col("id") % 2000).alias("incident_id"))
    victims = spark.range(1990, 2010).select(
        F.lit("teens_killed").alias("source"), F.col("id").alias("incident_id"), F.lit(1).alias("n_victims")
    )
    found = quality.orphan_victim_records(victims.unionByName(victims), reports, task_rows=100)
    assert sorted(r.incident_id for r in found.collect()) == sorted([*range(2000, 2010)] * 2)
    found.explain()
    assert ", 41), REPARTITION_BY_NUM" in capsys.readouterr().out
