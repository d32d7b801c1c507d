"""Stored tables and views in the session catalog.

A stored table is an external Parquet table whose files live in a version
folder under the warehouse.  Replacing its contents writes a complete new
version first and then repoints the table with one catalog operation, so a job
that stops midway leaves the previous contents readable, and readers see either
the old or the new rows, never a half-written table.  Old version folders are
left in place for readers still scanning them; removing them is a retention
decision for the operator.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from incidentkit.session import new_version_id, warehouse_root


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder that a stored table currently reads, or None if it is not stored."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    return None


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns that a stored table's folders are split by."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def versions_root(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/_versions/{name.replace('.', '/')}"


def _ddl_columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it does not exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns_ddl: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Point catalog table ``name`` at ``location``, creating it if needed.

    Partitioned tables discover their partitions from the folder, so moving the
    location moves all partitions at once.  An empty result still gets its
    folder, so the table reads as empty rather than missing.  A table with other
    columns, types or partitions is dropped and created anew; its files stay.
    """
    ensure_folder(spark, location)
    wanted = StructType.fromDDL(columns_ddl)
    if table_exists(spark, name) and (
        [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in wanted]
        or partition_columns(spark, name) != list(partition_by)
    ):
        spark.sql(f"DROP TABLE {_quote(name)}")
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
        return
    partition_clause = ""
    if partition_by:
        partition_clause = "PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        previous = spark.conf.get("spark.sql.hive.manageFilesourcePartitions", None)
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    try:
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({columns_ddl}) USING parquet "
            f"{partition_clause} LOCATION '{location}'"
        )
    finally:
        if partition_by:
            if previous is None:
                spark.conf.unset("spark.sql.hive.manageFilesourcePartitions")
            else:
                spark.conf.set("spark.sql.hive.manageFilesourcePartitions", previous)


def write_version(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new, complete version folder of table ``name``."""
    location = f"{versions_root(spark, name)}/{new_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically replace the contents of stored table ``name`` with ``df``.

    A rerun replaces, never appends.  No folder is ever overwritten: the rows
    go to a fresh version folder, so ``df`` may even read the table it
    replaces.  Returns the stored table.
    """
    location = write_version(spark, df, name, partition_by)
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    part_cols = [df.schema[c] for c in partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
    register_table(spark, name, location, ddl, partition_by)
    return spark.table(name)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` to stored table ``name`` (positional, like INSERT INTO)."""
    df.write.insertInto(name)


def create_or_replace_view(spark: SparkSession, view: str, table: str, query: str | None = None) -> DataFrame:
    """Publish a catalog view that reads stored table ``table`` at query time.

    It shows all of the table, or what ``query`` selects.

    The view is a catalog object, so it outlives the session when the catalog
    is a persistent metastore; rows appended to the table appear through it
    without republishing.  Replacing it with the same definition changes
    nothing.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS {query or f'SELECT * FROM {_quote(table)}'}")
    return spark.table(view)


def alter_view(spark: SparkSession, view: str, table: str) -> DataFrame:
    """Redefine an existing view over ``table``."""
    spark.sql(f"ALTER VIEW {_quote(view)} AS SELECT * FROM {_quote(table)}")
    return spark.table(view)


def publish_files(spark: SparkSession, view: str, folders: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Let ``view`` read ``columns`` from Parquet folders that share a parent path.

    One catalog operation replaces files and columns together, so readers see the old
    or the new rows, and the view's name may move on to other columns.
    """
    root = posixpath.commonprefix(folders).rpartition("/")[0]
    paths = ",".join(f[len(root) + 1:] for f in folders)
    source = f"{root}/{{{paths}}}" if len(folders) > 1 else folders[0]
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS SELECT {names} FROM parquet.`{source}`")
    return spark.table(view)
