"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the component's smallest node), for each node but the roots.

    ``edges`` has a and b (long). Large-star and small-star steps alternate: each hangs
    a node's neighbours under its smallest one, until every component is a star. A node
    with very many neighbours is aggregated before it moves and joined in split parts.
    """
    spark = edges.sparkSession

    def stored(found: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_path(spark, "components", fresh=True)
        found.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
             .distinct().write.parquet(path)
        found = spark.read.parquet(path)
        print_ = found.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        return found, tuple(print_)

    edges, now = stored(edges)
    before = None
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.withColumnRenamed("m", "b")))
        before = now
        edges, now = stored(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
