"""Connected groups of linked documents, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    row = links.select(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_groups(links: DataFrame) -> DataFrame:
    """Give every linked node the least node of its group.

    ``links`` has two columns ``a`` and ``b`` of comparable ids in any order, possibly repeated;
    the result has one row ``node, root`` for each id that has a link to another.  Each pass ties
    nodes to the least neighbour of their neighbour, first upwards and then downwards,
    which needs about log(longest chain) passes.  A pass is checkpointed, so that the
    plan stays short and a lost executor costs one pass only.  No link gives no rows.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = down.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
