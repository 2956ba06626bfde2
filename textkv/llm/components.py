"""Connected components of an undirected graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textkv.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (two bigint columns).

    The component is its smallest node.  Each round points every node's larger
    neighbours, then its smaller ones, to the smallest node it knows; the
    number of rounds grows with the logarithm of the graph's size.  A node with
    very many neighbours is one sorted, spilling run.
    """
    a, b = edges.columns
    links = written(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    smallest = F.min("to").over(Window.partitionBy("node"))
    seen = None
    while True:
        both = links.unionAll(links.select("to", "node"))
        larger = (both.withColumn("least", F.least("node", smallest))
                  .where(F.col("to") > F.col("node")).select(F.col("to").alias("node"),
                                                             F.col("least").alias("to")))
        smaller = (larger.distinct().withColumn("least", smallest)
                   .select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
                   .where(F.col("node") != F.col("to")).distinct())
        links = written(smaller, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("to").alias("node"), "to").distinct()
            return links.unionAll(roots).withColumnRenamed("to", "component")
        seen = state
