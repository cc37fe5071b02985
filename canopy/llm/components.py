"""Connected components of a table of links, by alternating star contraction.

Every step links a node's neighbours to the smallest of them, first the larger neighbours,
then the smaller ones, until each component is a star around its smallest node. Links stay in
tables; only their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import fresh_path


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for all nodes of ``links`` (a, b)."""
    spark = links.sparkSession
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        at = fresh_path(spark, "links")
        links.write.parquet(at)
        links = spark.read.parquet(at)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                                  .distinct())
        seen = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        star = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = star.where("a <> b").distinct()
