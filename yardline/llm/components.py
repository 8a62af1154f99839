"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.expressions import stored


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node that links reach), for every node with a link.

    `links` has the columns a and b. In each pass every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones, which at
    least halves long chains; it ends when all links point to a smallest node.
    """
    now, before = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        now = stored(now, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b")).distinct()
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        now = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(least.select("a", "least")).where("a != b").distinct())
