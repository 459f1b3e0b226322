"""Connected components of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``).

    Each round, every node joins the best of its neighbours, or stays itself,
    and links between joined nodes vanish. In the first round the best node is
    the one with most links, which leaves little of star-shaped groups; after
    that an order drawn anew each round decides, so that a fixed share of the
    nodes goes on long chains as well. Components are named by one of their
    nodes.
    """
    links = settled(links.filter("a != b").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not links.isEmpty():
        ways = links.select("a", "b").union(links.select("b", "a"))
        if turn == 0:
            degree = ways.groupBy(F.col("a").alias("b")).agg((-F.count("*")).alias("weight"))
            ways = ways.join(degree, "b").union(degree.select("b", F.col("b").alias("a"), "weight"))
        else:
            ways = ways.union(ways.select("a", "a").distinct()).withColumn("weight", F.xxhash64("b", F.lit(turn)))
        joins = settled(ways.groupBy("a").agg(F.min(F.struct("weight", "b"))["b"].alias("new")))
        new = {c: joins.select(F.col("a").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab"}
        links = settled(links.join(new["a"], "a").join(new["b"], "b").filter("new_a != new_b")
                        .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
        labels = (labels.join(joins, F.col("component") == F.col("a"), "left")
                  .select("node", F.coalesce("new", "component").alias("component")))
        turn += 1
    return settled(labels)
