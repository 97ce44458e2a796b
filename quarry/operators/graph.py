"""Connected components of a large sparse graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import run_folder


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for
    every node in ``links``.

    Each round first links every node's larger neighbours to its smallest one,
    then every node and its smaller neighbours to the smallest of them.  The
    number of rounds grows with the logarithm of the largest distance.  A
    round's links are written to the shared folder, which keeps the plan short
    and lets a lost executor's work be read again.  A node with very many
    neighbours is only ever aggregated and joined, never gathered.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    edges.write.parquet(f"{folder}/0")
    edges, before, step = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A local minimum's own link is kept by its neighbours' step below.
        large = large.filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.union(least.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
        step += 1
        small.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        # Same links as before: every node points at its smallest one.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.union(roots)
