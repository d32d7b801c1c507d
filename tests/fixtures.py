"""A hand-sized incident data set with the edge cases spelled out.

All state, city and street names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from incidentkit.sources.schema import (
    INCIDENTS_RAW_SCHEMA,
    INJURED_SCHEMA,
    KILLED_SCHEMA,
    STATES_SCHEMA,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


REPORTED = ts("2023-01-01 00:00:00")

# exact copies, a NULL address, a time just before midnight on New Year's Eve,
# a state outside the lookup, a NULL count and a near copy ("St" / "Street")
RAW_ROWS = [
    (1, ts("2019-02-17 00:00:00"), "Alder", "Ashby", "1 Elm St", 1, 3),
    (1, ts("2019-02-17 00:00:00"), "Alder", "Ashby", "1 Elm St", 1, 3),
    (1, ts("2019-02-17 00:00:00"), "Alder", "Ashby", "1 Elm St", 1, 3),
    (2, ts("2019-07-04 00:00:00"), "Alder", "Ashby", None, 0, 4),
    (2, ts("2019-07-04 00:00:00"), "Alder", "Ashby", None, 0, 4),
    (3, ts("2019-12-31 23:59:59"), "Alder", "Brook", "3 Oak St", 1, 4),
    (4, ts("2020-01-01 00:00:00"), "Birch", "Ashby", "4 Ash St", 4, 12),
    (5, ts("2022-07-05 00:00:00"), "Alder", "Ashby", "5 Fir St", 2, 2),
    (5, ts("2022-07-05 00:00:00"), "Alder", "Ashby", "5 Fir Street", 2, 2),
    (6, ts("2020-07-10 00:00:00"), "Dogwood", "Dale", "6 Yew St", None, 5),
]

NULL_STATE_ROW = (7, ts("2021-03-01 00:00:00"), None, "Eden", None, 1, 4)

STATES = [(1, "Alder", "AL"), (2, "Birch", "BI"), (3, "Cedar", "CE")]

VICTIMS = {
    "children_killed": [(1, 1), (99, 1)],
    "children_injured": [(2, None), (4, 2), (4, 1)],
    "teens_killed": [(4, 1)],
    "teens_injured": [(3, 2), (5, 1)],
}

YEARS = [2019, 2020, 2021, 2022]


def raw_frame(spark, extra=()):
    rows = [r + (REPORTED,) for r in list(RAW_ROWS) + list(extra)]
    return spark.createDataFrame(rows, INCIDENTS_RAW_SCHEMA)


def states_frame(spark):
    return spark.createDataFrame(STATES, STATES_SCHEMA)


def victim_frames(spark):
    out = {}
    for name, rows in VICTIMS.items():
        schema = KILLED_SCHEMA if name.endswith("killed") else INJURED_SCHEMA
        out[name] = spark.createDataFrame(rows, schema)
    return out


def write_folder(spark, folder: str, extra=()) -> str:
    """Write the fixture tables as ``<folder>/<name>.parquet`` files."""
    raw_frame(spark, extra).coalesce(1).write.parquet(f"{folder}/incidents_raw.parquet")
    states_frame(spark).coalesce(1).write.parquet(f"{folder}/states.parquet")
    for name, df in victim_frames(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
