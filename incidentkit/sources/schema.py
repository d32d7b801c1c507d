"""Declared schemas of the incident tables.

Files are always read with these schemas, never with inferred types, so a file
with a wrong column type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns that identify one incident version; reported_at is not one.
INCIDENT_COLUMNS = [
    "incident_id",
    "incident_ts",
    "state",
    "city",
    "address",
    "n_killed",
    "n_injured",
]

RAW_COLUMNS = INCIDENT_COLUMNS + ["reported_at"]

INCIDENTS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_ts", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("n_killed", T.LongType()),
        T.StructField("n_injured", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

KILLED_SCHEMA = T.StructType(
    [T.StructField("incident_id", T.LongType()), T.StructField("n_killed", T.LongType())]
)
INJURED_SCHEMA = T.StructType(
    [T.StructField("incident_id", T.LongType()), T.StructField("n_injured", T.LongType())]
)

# Victim tables: name -> (age group, outcome, count column, schema).
VICTIM_TABLES = {
    "children_killed": ("child", "killed", "n_killed", KILLED_SCHEMA),
    "children_injured": ("child", "injured", "n_injured", INJURED_SCHEMA),
    "teens_killed": ("teen", "killed", "n_killed", KILLED_SCHEMA),
    "teens_injured": ("teen", "injured", "n_injured", INJURED_SCHEMA),
}

# Short measure suffixes of the panel, in panel column order.
VICTIM_MEASURES = {
    "children_killed": "ck",
    "children_injured": "ci",
    "teens_killed": "tk",
    "teens_injured": "ti",
}

PARTICIPANTS_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

POPULATION_SCHEMA = T.StructType(
    [T.StructField("state_name", T.StringType()), T.StructField("population", T.LongType())]
)

STATES_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("state_abbrev", T.StringType()),
    ]
)

PANEL_MEASURES = [
    "total_incidents",
    "total_killed",
    "total_injured",
    "total_ck",
    "total_ci",
    "total_tk",
    "total_ti",
]
PANEL_COLUMNS = ["state", "year"] + PANEL_MEASURES

DEFAULT_YEARS = (2019, 2020, 2021, 2022)
DEFAULT_STATE = "Harrowgate"
