"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.session import cut_lineage


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of steps that are over.

    It does so when the driver collects garbage, which may take half an hour to
    happen by itself; an iteration leaves many small files until then.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b); a component is named after its smallest id.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, about the smallest node it knows. The
    number of rounds grows with the logarithm of the longest path, and nodes
    with many links are aggregated on the map side.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                        .where("u < v").distinct())
    before = None
    while True:
        both = stars.union(stars.select("u", "v")).toDF("v", "u")
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        larger = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        smallest = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = (larger.join(smallest, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                   .union(smallest.select("v", "m")).where("u < v").distinct())
        stars = cut_lineage(smaller)
        free_shuffles(stars.sparkSession)
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select(F.col("v").alias("id"), F.col("u").alias("component_id")).union(
                stars.select("u", "u").distinct()).distinct()
        before = now
