"""Mixing sources to target weights by hierarchical budgets.

A token budget runs down a tree such as domain > language > source. Each node
divides its share among its children by weight. A child that cannot use its
share, because its text is short even when repeated, leaves the rest to its
siblings; only what a whole branch cannot use goes to the branch's own
siblings. Every source then contributes a prefix of its token stream, in which
each epoch holds all its documents once, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsight.llm.text import words
from shopsight.session import cut_lineage

#: Ranges of the seeded order in which a source's tokens are summed up, so that no source has to fit a task.
RANGES = 4096
#: Parts into which a source's documents are dealt when they meet its budget.
PARTS = 64


def budgets(leaves: DataFrame, weights: Mapping[tuple[str, ...], float], budget: int, depth: int) -> DataFrame:
    """(path, tokens, capacity, budget) of each source.

    ``leaves`` holds (path, tokens, capacity), one row per source, where
    ``path`` is an array of ``depth`` names. ``weights`` has the weight of a
    node by its path from the top; nodes that it lacks weigh 1, and nodes of
    weight 0 get nothing. The budget is cut to what all sources can give.
    """
    spark = leaves.sparkSession
    given = spark.createDataFrame([(list(k), float(v)) for k, v in weights.items()], "node array<string>, weight double")
    weighed = leaves
    for level in range(1, depth + 1):
        own = given.where(F.size("node") == level).select(F.col("node").alias(f"node{level}"), F.col("weight").alias(f"weight{level}"))
        weighed = (weighed.withColumn(f"node{level}", F.slice("path", 1, level)).join(F.broadcast(own), f"node{level}", "left")
                   .fillna(1.0, [f"weight{level}"]).where(F.col(f"weight{level}") > 0))
    share = weighed.groupBy(F.array().cast("array<string>").alias("parent")).agg(
        F.least(F.lit(float(budget)), F.sum("capacity")).alias("share"))
    for level in range(1, depth + 1):
        children = weighed.groupBy(F.col(f"node{level}").alias("node"), F.col(f"weight{level}").alias("weight")).agg(
            F.sum("capacity").cast("double").alias("capacity")).withColumn("parent", F.slice("node", 1, level - 1))
        share = divide(children.join(share, "parent")).select(F.col("node").alias("parent"), "share")
    return leaves.join(share.withColumnRenamed("parent", "path"), "path").select(
        "path", "tokens", "capacity", F.floor(F.col("share") + 1e-6).alias("budget"))


def divide(children: DataFrame) -> DataFrame:
    """Each parent's share among its children: by weight, but none above its capacity.

    Sorted by capacity per weight, the children fill up one after the other as
    the common level rises, so running sums tell which are full.
    """
    family = Window.partitionBy("parent")
    level = F.col("capacity") / F.col("weight")
    to_here = family.orderBy(level, "node").rowsBetween(Window.unboundedPreceding, 0)
    full = (F.sum("capacity").over(to_here) + level * (F.sum("weight").over(family) - F.sum("weight").over(to_here))
            <= F.col("share") * (1 + 1e-12))
    marked = children.withColumn("full", full)
    left = F.col("share") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(family)
    return marked.select("node", F.when(F.col("full"), F.col("capacity"))
                         .otherwise(F.greatest(left, F.lit(0)) * F.col("weight") / open_weight).alias("share"))


def mix(docs: DataFrame, levels: list[Column], weights: Mapping[tuple[str, ...], float], share: float,
        epochs: int = 1, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, path, epoch, n_tokens, taken): which tokens of which documents the mixture uses.

    ``levels`` are the names from the top of the tree to the source; nulls
    count as an empty name. The budget is ``share`` of all tokens, where tokens
    are words. No source is repeated more than ``epochs`` times. A document
    appears once per epoch that includes it, with its first ``taken`` tokens;
    only the last document of a source's prefix can be cut. Documents without
    tokens take part in whole epochs. An empty table gives an empty mixture.
    """
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels])
    # Written out once: every use below would read and split all texts again.
    sized = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), path.alias("path"),
                                    F.size(words(F.coalesce(F.col(text), F.lit("")))).cast("long").alias("n_tokens")))
    leaves = sized.groupBy("path").agg(F.sum("n_tokens").alias("tokens")).withColumn("capacity", F.col("tokens") * epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    planned = (budgets(leaves, weights, int(total * share), len(levels)).where("budget > 0")
               .select("path", F.expr("budget div tokens").alias("whole"), (F.col("budget") % F.col("tokens")).alias("part")))
    # A source may hold most documents, so its budget goes to each of its parts.
    dealt = planned.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    drawn = sized.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).join(
        dealt, ["path", "deal"]).withColumn("draw", F.xxhash64("doc_id", F.lit(seed), "whole"))
    drawn = drawn.withColumn("range", F.shiftright("draw", 52) + RANGES // 2)
    ranges = drawn.groupBy("path", "range").agg(F.sum("n_tokens").alias("sum"))
    earlier = F.coalesce(F.sum("sum").over(
        Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("path", "range").orderBy("draw", "doc_id")
                                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (drawn.withColumn("within", within)
              .join(ranges.select("path", "range", earlier.alias("earlier")), ["path", "range"])
              .withColumn("rest", F.col("part") - F.col("earlier") - F.col("within")))
    in_epoch = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
    return in_epoch.where("epoch < whole or rest > 0").select(
        "doc_id", "path", F.col("epoch").cast("int").alias("epoch"), "n_tokens",
        F.when(F.col("epoch") < F.col("whole"), F.col("n_tokens")).otherwise(F.least("rest", "n_tokens")).alias("taken"))


def first_tokens(text: Column, n: Column) -> Column:
    """The text's first ``n`` words, with single spaces between them."""
    return F.array_join(F.slice(words(text), F.lit(1), n.cast("int")), " ")
