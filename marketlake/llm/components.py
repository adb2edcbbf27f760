"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``, both long).

    ``component`` is the least node that can be reached.  Each round first ties
    the larger neighbours of a node to its least neighbour and then the smaller
    ones, until every node hangs on the least one of its component.  Nodes of
    any degree only ever meet in sums and joins.  Each round's edges are written
    under ``folder``, which must be shared and new, so lineage stays short.
    """
    spark = edges.sparkSession
    tied = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        path = f"{folder}/round-{step}"
        tied.write.parquet(path)
        tied = spark.read.schema("a long, b long").parquet(path)
        now = tied.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tied.select("b", "b").distinct())
        before, step = now, step + 1
        both = tied.union(tied.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a").where("b != least").select("b", "least").toDF("a", "b").union(least.toDF("a", "b")).distinct()
