"""Connected components of links between 64-bit ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import run_folder


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links`` (columns ``a`` and ``b``).

    Every round links the neighbours of each id to the smallest among them, first
    the larger ones, then the smaller ones, until nothing changes. Links of a round
    are written to shared storage, so a lost executor costs no earlier round. Links
    of an id to itself are ignored.
    """
    spark = links.sparkSession
    root = run_folder(spark, name)

    def store(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{root}/{step}")
        stored = spark.read.parquet(f"{root}/{step}")
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    # A link is kept once, from its larger id to its smaller one.
    edges, state = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct(), 0)
    step = 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        before, step = state, step + 1
        edges, state = store(smaller.where("a <> b").distinct(), step)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
