"""Connected components of a graph given by its links, with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the links ``a``, ``b``.

    Each round hooks every id to its smallest neighbour, follows the hooks once more and merges what they join;
    the links left over connect the merged ids. Rounds grow with the logarithm of a component's size.
    """
    labels, left = None, stored(links.select("a", "b").where("a <> b"), "links")
    while labels is None or not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).withColumn("to", F.least("id", "to"))
        hooks = stored(hooks, "hooks")
        further = hooks.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = stored(hooks.join(further, "to").select("id", F.col("root").alias("component")), "roots")
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("id").alias("component"), F.col("component").alias("root"))
            labels = labels.join(onward, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
            labels = stored(labels, "labels")
        a, b = (roots.select(F.col("id").alias(x), F.col("component").alias(f"_{x}")) for x in "ab")
        merged = left.join(a, "a").join(b, "b").where("_a <> _b")
        left = stored(merged.select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "links")
    return labels
