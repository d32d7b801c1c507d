"""Session helpers: shared work folders and a session builder for the CLI."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Narrow rows that one task writes with ease.
_TASK_ROWS = 250_000


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext).  When neither is set, the session's warehouse
    folder is used, which is shared storage on a cluster as well; the chosen
    folder is then also set as the SparkContext checkpoint directory so that
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return _strip_slash(current)
        root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return _strip_slash(root)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable (shared) folder."""
    checkpoint_root(spark)


def staged(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so that a lost executor costs no more than one step, and
    gives the planner real sizes to choose joins by.

    ``rows`` is about how many narrow rows may come, if known.  Then few rows are
    written by few tasks, however many partitions a shuffle has.
    """
    if rows is not None:
        df = df.coalesce(max(8 * df.sparkSession.sparkContext.defaultParallelism, rows // _TASK_ROWS))
    path = f"{checkpoint_root(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which stored table versions are written."""
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))


def source_tag(*parts: str) -> str:
    """A short stable tag for a set of input paths (keys stream checkpoints)."""
    digest = hashlib.sha1("\0".join(parts).encode("utf-8")).hexdigest()
    return digest[:12]


def new_version_id() -> str:
    """Unique name for a new table version folder."""
    return uuid.uuid4().hex


def build_session(app_name: str = "incidentkit", master: str | None = None) -> SparkSession:
    """Session with the settings these jobs are written for.

    Adaptive execution re-plans joins and partition counts from runtime sizes
    and splits skewed join partitions; the session time zone is pinned so that
    calendar keys never shift.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
