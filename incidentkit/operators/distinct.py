"""Removing repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``; NULLs compare equal.

    Planned as a two-phase hash aggregate: copies collapse inside each map task
    before the shuffle, so even a group of copies holding a large share of all
    rows sends at most one row per task across the network.
    """
    return df.select(*columns).dropDuplicates()
