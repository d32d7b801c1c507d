"""Fatality classifier: a planted rule it must learn, odd rows it must score,
and held-out log-loss on the real tables against the base-rate guess."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from incidentkit import jobs
from incidentkit.plans import classifier
from incidentkit.sources.schema import INCIDENTS_RAW_SCHEMA
from tests.conftest import sf_dir
from tests.fixtures import REPORTED, raw_frame

COLUMNS = [
    "incident_id",
    "incident_ts",
    "state",
    "city",
    "n_injured",
    "killed",
    "p_killed",
    "predicted_killed",
    "split",
]


def _planted(spark, n=4000, seed=7):
    """Made-up incidents where someone is killed exactly when the state is
    Alder or nobody was injured; city and date carry no signal."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        state = rng.choice(["Alder", "Birch", "Cedar", "Dune"])
        injured = rng.randint(0, 6)
        killed = 1 if state == "Alder" or injured == 0 else 0
        day = dt.datetime(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 1400))
        city = rng.choice(["Ashby", "Bolton", "Crewe", "Dunmore", "Eyre"])
        rows.append((i + 1, day, state, city, None, killed, injured, REPORTED))
    return spark.createDataFrame(rows, INCIDENTS_RAW_SCHEMA)


def test_learns_a_planted_rule(spark):
    scored = classifier.fatality_classifier(_planted(spark))
    assert scored.columns == COLUMNS
    m = classifier.holdout_metrics(scored).first()
    assert m["n_holdout"] > 600
    assert m["accuracy"] >= 0.99
    assert classifier.holdout_auc(scored) >= 0.99


def test_split_is_by_incident_and_covers_every_row(spark):
    raw = _planted(spark)
    # A second version of every incident with a changed count must land on
    # the same side of the split as the first.
    revised = raw.withColumn("n_injured", F.col("n_injured") + 1)
    both = raw.unionByName(revised)
    scored = classifier.fatality_classifier(both)
    assert scored.count() == both.count()
    sides = scored.groupBy("incident_id").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = scored.where("split = 'holdout'").count() / scored.count()
    assert 0.15 < share < 0.25


def test_odd_rows_are_scored(spark):
    odd = [
        (9001, None, None, None, None, None, None, REPORTED),  # nothing known
        (9002, dt.datetime(2020, 5, 1), "  alder ", "ASHBY", None, 2, -1, REPORTED),
        (9003, dt.datetime(2020, 5, 2), "Nowhere", "Eden", None, 0, 250, REPORTED),
    ]
    raw = raw_frame(spark).unionByName(spark.createDataFrame(odd, INCIDENTS_RAW_SCHEMA))
    scored = classifier.fatality_classifier(raw.unionByName(_planted(spark, 500)))
    got = {r["incident_id"]: r for r in scored.where("incident_id >= 9001").collect()}
    assert set(got) == {9001, 9002, 9003}
    assert got[9001]["killed"] is None
    assert got[9002]["killed"] is True and got[9003]["killed"] is False
    for r in got.values():
        assert 0.0 <= r["p_killed"] <= 1.0
        assert r["predicted_killed"] == (r["p_killed"] >= 0.5)


def _log_loss(rows):
    eps = 1e-12
    total = 0.0
    for p, y in rows:
        p = min(max(p, eps), 1 - eps)
        total -= math.log(p) if y else math.log(1 - p)
    return total / len(rows)


def test_beats_the_base_rate_on_held_out_incidents(spark):
    scored = jobs.fatality_classifier(spark, sf_dir("sf0.01"))
    raw_rows = jobs.incidents(spark, sf_dir("sf0.01")).count()
    assert scored.count() == raw_rows
    held = [
        (r["p_killed"], r["killed"])
        for r in scored.where("split = 'holdout' AND killed IS NOT NULL").collect()
    ]
    base = sum(y for _, y in held) / len(held)
    assert _log_loss(held) < _log_loss([(base, y) for _, y in held]) - 0.01
    assert classifier.holdout_auc(scored) > 0.6
