"""Tables kept in parts, so that a merge rewrites only the parts that it touches.

Each part holds the rows of one range or group of keys in a folder of its own.  A
listing names the current folder of every part.  A merge writes new folders for the
parts that its rows fall in and stores a new listing; all other folders are carried
over.  Readers use a view over the listed folders, which is replaced in one step, so
they see all of a merge or nothing.  Folders no longer listed are left for readers
still scanning them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentkit.session import new_version_id
from incidentkit.sources import catalog

LISTING_DDL = "part BIGINT, folder STRING"
#: How Spark names the folder of the rows without a part.
NO_PART = "__HIVE_DEFAULT_PARTITION__"
_PART = "part_of_key"

Listing = dict[int | None, str]


def id_range(key: str, width: int) -> Column:
    """The range of ``width`` ids that a row is in, named by its first id; NULL without an id."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def key_group(keys: list[str], groups: int) -> Column:
    """One of ``groups`` groups, by a hash of the key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(groups))


def read_listing(listing: DataFrame) -> Listing:
    return {r.part: r.folder for r in listing.collect()}


def listing_frame(spark: SparkSession, listing: Listing) -> DataFrame:
    return spark.createDataFrame(list(listing.items()), LISTING_DDL).coalesce(1)


def merge_parts(
    changes: DataFrame, part: Column, current: Listing, root: str, combine: Callable[[DataFrame], DataFrame]
) -> Listing:
    """Combine ``changes`` with the stored rows of the parts they fall in; returns the new listing.

    ``combine`` gets stored and changed rows together and returns rows with the same
    columns and parts, at least one for every part.  Nothing under ``root`` is
    overwritten, so a merge that stopped can be done again from the same listing.
    """
    spark = changes.sparkSession
    touched = [r[0] for r in changes.select(part).distinct().collect()]
    stored = [current[p] for p in touched if p in current]
    if stored:
        changes = spark.read.schema(changes.schema).parquet(*stored).unionByName(changes)
    version = f"{root}/{new_version_id()}"
    # One task per part keeps a part in few files; its size is bounded by its range of keys.
    combine(changes).withColumn(_PART, part).repartition(_PART).write.partitionBy(_PART).parquet(version)
    return current | {p: f"{version}/{_PART}={NO_PART if p is None else p}" for p in touched}


def publish_parts(spark: SparkSession, view: str, listing: Listing, columns: list[str]) -> DataFrame:
    """Let ``view`` read the listed folders."""
    return catalog.publish_files(spark, view, list(listing.values()), columns)
