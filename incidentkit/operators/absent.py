"""Finding dimension members that no fact names.

``NOT IN`` semantics differ from a plain anti-join: when the compared fact
values include NULL, no member can be shown absent and the answer is empty.
These operators reduce the facts to their distinct (group, value) pairs with a
partial aggregate first, so the joins only ever see small inputs, and let
adaptive execution pick a broadcast from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def absent_members(
    members: DataFrame,
    member_col: str,
    facts: DataFrame,
    fact_col: str,
    group_cols: Sequence[str] = (),
    null_aware: bool = True,
) -> DataFrame:
    """Rows of ``members`` whose ``member_col`` equals no ``fact_col`` value.

    With ``group_cols`` the test is made per group: ``members`` and ``facts``
    both carry the group columns and a member is absent from a group when no
    fact of that group names it.  With ``null_aware`` (the ``NOT IN`` rule) a
    group whose facts include a NULL value yields no rows.
    """
    keys = list(group_cols)
    # One aggregate gives the distinct values and a NULL flag per group; each
    # join reads a column-pruned, partially aggregated copy of it, so only the
    # compared columns are scanned and at most one row per value and task is
    # shuffled.
    observed = facts.groupBy(*keys, F.col(fact_col).alias("__value")).agg(
        F.max(F.col(fact_col).isNull()).alias("__is_null")
    )
    cond = [members[member_col] == observed["__value"]]
    cond += [members[k] == observed[k] for k in keys]
    result = members.join(observed, on=cond, how="left_anti")
    if null_aware:
        null_groups = observed.where(F.col("__is_null")).select(*keys, "__is_null")
        if keys:
            result = result.join(null_groups, on=keys, how="left_anti")
        else:
            result = result.join(null_groups, on=F.lit(True), how="left_anti")
    return result
