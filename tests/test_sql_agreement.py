"""Each analysis with a SQL statement returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet files, so the DataFrame plans are
checked against an independent engine.  Order is compared separately.
"""

from __future__ import annotations

import pytest

from incidentkit import jobs
from incidentkit.plans import sql as sql_statements
from tests.conftest import sf_dir
from tests.helpers import as_bag, duckdb_rows, spark_rows

NAMES = sql_statements.names()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, scale):
    folder = sf_dir(scale)
    cols, rows = spark_rows(getattr(jobs, name)(spark, folder))
    ref_cols, ref_rows = duckdb_rows(folder, sql_statements.statement(name))
    assert cols == ref_cols
    got, want = as_bag(rows), as_bag(ref_rows)
    assert got == want, (
        f"only in spark: {list((got - want).items())[:5]}; "
        f"only in sql: {list((want - got).items())[:5]}"
    )
