"""Left-join fan-out computed without multiplying rows.

Left-joining a fact row to several side tables on one key yields, for that fact
row, the cartesian product of its matches: ``prod(max(1, m_k))`` rows, where
``m_k`` is the number of matches in side table ``k``.  Any sum over the joined
rows can be written per fact row from per-key counts and sums of each side
table.  So each side table is pre-aggregated per key (with map-side partial
aggregation, which also absorbs a hot key), the fact rows are joined 1:1 to
that aggregate, and the multiplicities are applied arithmetically.  The result
equals the row-multiplying join exactly, without materialising it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_stats(tagged: DataFrame, sources: Sequence[str], key: str = "incident_id") -> DataFrame:
    """Per key: for each source ``s``, ``m_<s>`` matching rows and ``s_<s>`` sum.

    ``tagged`` has columns (source, key, n_victims).  NULL counts add 0 to the
    sum but still count as a matching row.  A key absent from a source gets
    ``m = 0`` and ``s = 0``.
    """
    aggs = []
    for s in sources:
        hit = F.col("source") == F.lit(s)
        aggs.append(F.sum(F.when(hit, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(f"m_{s}"))
        aggs.append(
            F.sum(F.when(hit, F.coalesce(F.col("n_victims"), F.lit(0))).otherwise(F.lit(0)))
            .cast("long")
            .alias(f"s_{s}")
        )
    return tagged.groupBy(key).agg(*aggs)


def join_side_stats(
    facts: DataFrame, stats: DataFrame, sources: Sequence[str], key: str = "incident_id"
) -> DataFrame:
    """Left-join fact rows to per-key side statistics, filling misses with 0.

    The statistics hold one row per key, so this join never multiplies rows.
    """
    joined = facts.join(stats, on=key, how="left")
    fills = {f"m_{s}": 0 for s in sources} | {f"s_{s}": 0 for s in sources}
    return joined.fillna(fills)


def multiplicity(sources: Sequence[str], skip: str | None = None) -> Column:
    """Rows each fact row becomes in the chained left join (optionally leaving
    out one side table)."""
    expr = F.lit(1).cast("long")
    for s in sources:
        if s == skip:
            continue
        expr = expr * F.greatest(F.col(f"m_{s}"), F.lit(1)).cast("long")
    return expr


def side_sum_over_join(source: str, sources: Sequence[str]) -> Column:
    """Sum of ``source``'s counts over the joined rows of one fact row."""
    return F.col(f"s_{source}") * multiplicity(sources, skip=source)
