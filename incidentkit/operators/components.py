"""Connected components of a graph given as links, for chains of any length.

Each round contracts the graph by two star steps.  The large star points every
larger neighbour of a node at the smallest label near that node; the small star
points a node and its smaller neighbours at the smallest of them.  Both keep
components intact, and the number of rounds grows with the logarithm of the
longest chain.  The rounds end when the links are stars: then every node points at
the smallest one of its component.

A node with very many links is met by partial aggregates and by a join that
adaptive execution splits, never by one task.  Each round is written out, so the
next one knows its size and joins few links without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentkit.session import staged


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return near.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    lower = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.unionByName(smallest.select("a", F.col("m").alias("b")))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either points at one node or is pointed at, but not both."""
    one, none = F.lit(1), F.lit(0)
    ends = links.select(F.col("a").alias("node"), one.alias("out"), none.alias("into")).unionByName(
        links.select(F.col("b").alias("node"), none.alias("out"), one.alias("into"))
    )
    both = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return both.where("out + into > 1").isEmpty()


def connected_components(links: DataFrame, rows: int | None = None) -> DataFrame:
    """(node, component) for each node of the links ``(a, b)``.

    ``component`` is the smallest node of the component.  Nodes without a link to
    another node are not in the result; NULL ends count as no link.
    ``rows`` is about how many links there are, if known.
    """
    links = staged(_pointed(links.select("a", "b")), rows)
    rows = links.count()
    while not _are_stars(links):
        links = staged(_pointed(_small_star(_large_star(links))), rows)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
