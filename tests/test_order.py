"""Sorted results come in their stated order; a minus means descending, with NULLs last."""

from __future__ import annotations

import pytest

from incidentkit import jobs
from tests.conftest import sf_dir

ORDERS = {
    "avg_casualties": "-avg_killed year state",
    "casualty_histogram": "total_shot",
    "casualty_totals_by_state": "-total_casualties state",
    "city_share_all_states": "state -number_incidents city",
    "city_share_staged": "-number_incidents city",
    "city_share_window": "-number_incidents city",
    "cumulative_incidents_by_state": "state year month",
    "incident_listing": "incident_date state",
    "incidents_by_month": "-number_incidents month",
    "incidents_by_state": "-number_incidents state",
    "incidents_by_state_and_month": "state month",
    "incidents_by_weekday": "-number_incidents weekday",
    "incidents_by_year": "number_incidents year",
    "incidents_by_year_month": "year month",
    "lookup_state_incident_counts": "number_incidents state_name",
    "state_share_by_year": "year -number_incidents state",
    "state_year_change": "state year",
}


def _place(row, keys):
    place = []
    for key in keys:
        value = row[key.lstrip("-")]
        if key.startswith("-"):
            place.append((value is None, 0 if value is None else -value))
        else:
            place.append((value is not None, value.encode() if isinstance(value, str) else value))
    return place


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORDERS)
def test_order(spark, name, scale):
    places = [_place(r, ORDERS[name].split()) for r in getattr(jobs, name)(spark, sf_dir(scale)).collect()]
    assert places == sorted(places)
