"""Hand-computed results on the small fixture, including row order."""

from __future__ import annotations

from decimal import Decimal

from incidentkit.plans import dimensions, panel, profile
from incidentkit.plans.incidents import dedup_incidents
from tests.fixtures import YEARS, raw_frame, states_frame, victim_frames, NULL_STATE_ROW


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dedup_keeps_near_copies(spark):
    inc = dedup_incidents(raw_frame(spark))
    assert inc.count() == 7
    assert dedup_incidents(inc).count() == 7  # applying it twice changes nothing


def test_profiles_and_order(spark):
    inc = dedup_incidents(raw_frame(spark))
    assert rows(profile.incidents_by_year(inc)) == [(2, 2020), (2, 2022), (3, 2019)]
    assert rows(profile.incidents_by_state(inc)) == [(5, "Alder"), (1, "Birch"), (1, "Dogwood")]
    assert rows(profile.incidents_by_month(inc)) == [(4, 7), (1, 1), (1, 2), (1, 12)]
    listing_ids = [r[0] for r in rows(profile.incident_listing(inc))]
    assert listing_ids == [1, 2, 3, 4, 6, 5, 5]
    span = rows(profile.date_span(inc))[0]
    assert (str(span[0]), str(span[1])) == ("2019-02-17", "2022-07-05")


def test_city_shares_window_equals_staged(spark):
    inc = dedup_incidents(raw_frame(spark))
    alder = rows(profile.city_share_window(inc, "Alder"))
    assert alder == [("Ashby", 4, Decimal("80.00"), 5), ("Brook", 1, Decimal("20.00"), 5)]
    birch = rows(profile.city_share_window(inc, "Birch"))
    assert birch == [("Ashby", 1, Decimal("100.00"), 1)]
    staged = profile.state_counts(inc)
    assert rows(profile.city_share_staged(inc, staged, "Alder")) == alder
    assert rows(profile.city_share_window(inc, "Nowhere")) == []


def test_means_are_exact_and_sorted(spark):
    inc = dedup_incidents(raw_frame(spark))
    got = rows(profile.avg_casualties(inc))
    assert got == [
        (2020, "Birch", Decimal("4.00"), Decimal("12.00")),
        (2022, "Alder", Decimal("2.00"), Decimal("2.00")),
        (2019, "Alder", Decimal("0.67"), Decimal("3.67")),
        (2020, "Dogwood", None, Decimal("5.00")),
    ]


def test_rounding_ties_half_up(spark):
    from pyspark.sql import functions as F

    from incidentkit.functions.arithmetic import exact_mean

    df = spark.range(200).select(F.when(F.col("id") == 0, 2).otherwise(1).alias("x"))
    assert df.agg(exact_mean("x")).first()[0] == Decimal("1.01")
    df = spark.range(40).select(F.when(F.col("id") < 23, 1).otherwise(0).alias("x"))
    assert df.agg(exact_mean("x")).first()[0] == Decimal("0.58")
    neg = spark.createDataFrame([(-1,), (0,), (0,), (0,), (0,), (0,), (0,), (0,)], "x long")
    assert neg.agg(exact_mean("x")).first()[0] == Decimal("-0.13")


def test_gaps_and_panel(spark):
    raw = raw_frame(spark)
    inc = dedup_incidents(raw)
    states = states_frame(spark)
    victims = victim_frames(spark)
    assert rows(dimensions.states_without_incidents(states, raw)) == [("Cedar",)]
    assert rows(dimensions.missing_states_by_year(states, raw, YEARS)) == [
        (2019, "Birch", 1),
        (2019, "Cedar", 2),
        (2020, "Alder", 1),
        (2020, "Cedar", 2),
        (2021, "Alder", 1),
        (2021, "Birch", 2),
        (2021, "Cedar", 3),
        (2022, "Birch", 1),
        (2022, "Cedar", 2),
    ]
    years = spark.createDataFrame([(y,) for y in YEARS], "year INT")
    assert rows(dimensions.missing_state_counts(years, states, raw, YEARS)) == [
        (2019, 2),
        (2020, 2),
        (2021, 3),
        (2022, 2),
    ]
    summary = sorted(rows(panel.state_year_summary(inc, victims)))
    assert summary == [
        ("Alder", 2019, 3, 2, 11, 1, 0, 0, 2),
        ("Alder", 2022, 2, 4, 4, 0, 0, 0, 2),
        ("Birch", 2020, 2, 8, 24, 0, 3, 2, 0),
        ("Dogwood", 2020, 1, None, 5, 0, 0, 0, 0),
    ]
    pre = {r[0]: r for r in rows(panel.state_year_summary_preaggregated(inc, victims))}
    assert pre["Birch"] == ("Birch", 2020, 1, 4, 12, 0, 3, 1, 0)
    assert panel.zero_fill_rows(states, raw, YEARS).count() == 9
    assert panel.state_year_panel(inc, states, victims, YEARS).count() == 13
    fan = {r[0]: r for r in rows(panel.panel_fanout_check(inc, victims))}
    assert fan[2020] == (2020, 2, 3, 1)


def test_null_state_blocks_not_in(spark):
    raw = raw_frame(spark, extra=[NULL_STATE_ROW])
    inc = dedup_incidents(raw)
    states = states_frame(spark)
    victims = victim_frames(spark)
    assert dimensions.states_without_incidents(states, raw).count() == 0
    lenient = rows(dimensions.states_without_incidents(states, raw, null_aware=False))
    assert lenient == [("Cedar",)]
    years = spark.createDataFrame([(y,) for y in YEARS], "year INT")
    assert rows(dimensions.missing_state_counts(years, states, raw, YEARS)) == [
        (2019, 2),
        (2020, 2),
        (2021, 0),
        (2022, 2),
    ]
    assert panel.state_year_panel(inc, states, victims, YEARS).count() == 11


def test_empty_reports_list_every_name(spark):
    raw = raw_frame(spark).limit(0)
    states = states_frame(spark)
    assert dimensions.states_without_incidents(states, raw).count() == 3
    span = rows(profile.date_span(raw))
    assert span == [(None, None)]


def test_dense_grid_and_reporting_shapes(spark):
    raw = raw_frame(spark)
    inc = dedup_incidents(raw)
    states = states_frame(spark)
    victims = victim_frames(spark)
    summary = panel.state_year_summary(inc, victims)
    grid = panel.dense_state_year_grid(summary, states, YEARS)
    assert grid.count() == 3 * 4
    dog = [r for r in rows(grid) if r[0] == "Dogwood"]
    assert dog == []
    full = panel.state_year_panel(inc, states, victims, YEARS)
    totals = {r[0]: r for r in rows(panel.panel_year_totals(full)) if not r[1]}
    grand = [r for r in rows(panel.panel_year_totals(full)) if r[1]][0]
    assert grand[2] == 8  # total_incidents over summary rows; zero rows add 0
    assert totals[2021][2] == 0
    pivot = {r[0]: r for r in rows(panel.state_year_pivot(full, YEARS))}
    assert pivot["Alder"] == ("Alder", 3, 0, 0, 2)
    assert pivot["Dogwood"] == ("Dogwood", None, 1, None, None)
    codes = {r[0]: r[-2:] for r in rows(panel.panel_with_state_codes(full, states))}
    assert codes["Birch"] == (2, "BI") and codes["Dogwood"] == (None, None)
