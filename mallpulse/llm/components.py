"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is named by its smallest node.

    Each round hangs every node on the smallest node it knows of, first among
    its larger neighbours and then among its smaller ones, until all hang on the
    smallest of their component.  The number of rounds grows with the logarithm
    of the longest chain.  Each round's links are written to shared storage, so a
    lost executor costs a part of one round.  Nulls and self-links are ignored.
    """
    def mark(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def lowest(table: DataFrame) -> DataFrame:
        """For each a, the smaller of a and its smallest neighbour b."""
        return table.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    # a > b throughout
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := mark(now)) != before:
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.distinct(), "links")
        small = lowest(large)
        now = materialize(large.join(small, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                          .union(small.select("a", F.col("low").alias("b"))).distinct(), "links")
    named = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(now.select("b", "b").distinct())
