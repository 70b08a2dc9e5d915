"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes linearly over the training run. The integral of its schedule is the
number of words the run takes from it; the inverse of that integral turns a count of words already taken
from the source into a training position between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellerlake.llm.common import SPACES, running_total, words


def _targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``target`` words for each source: ``share`` of all words dealt by weight, none above ``most`` times its size.

    What a full source cannot take goes to the others by weight. That ends at one level: each source gets the
    smaller of its limit and its weight times the level. Sources fill up in the order of limit over weight, so
    running sums in that order give the level. The table has one row per source.
    """
    limit = F.col("source_size") * F.lit(most)
    fill = Window.orderBy(limit / F.col("weight"), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    level = (F.sum("source_size").over(total) * F.lit(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # A source is full if the level at its turn exceeds its limit. The first that isn't full sets the level; those after
    # it, had it been full, would see lower ones.
    open_level = F.when(level * F.col("weight") <= limit, level)
    leveled = sizes.withColumn("_level", open_level).withColumn("_level", F.max("_level").over(total))
    return leveled.withColumn(
        "target", F.least(limit, F.coalesce(F.col("_level") * F.col("weight"), limit))
    ).drop("_level")


def curriculum(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    drifts: tuple[float, ...] = (0.5, 0.0, -0.5),
    share: float = 1.5,
    most: float = 2.0,
    key: tuple[str, ...] = (),
) -> DataFrame:
    """The training plan: one row per document with the words taken from it and its training positions.

    Sources in code point order, null last, have the ``weights`` in turn. A source's weight falls over the run
    from (1 + drift) to (1 - drift) times its mean, with the ``drifts`` in turn. The plan takes ``share`` times
    the words of all documents.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``, the
    places in training (0 to 1) of the document's first and later readings, ordered by the first of them;
    documents that aren't taken have none and come last. The reading that meets the end of a source's target
    counts up to that end. Null and empty texts have no words and cost nothing. Repeated rows are planned
    each on its own; columns named in ``key`` are returned too and tell them apart. An empty table gives an
    empty plan.
    """
    sized = docs.select(*key, "doc_id", "source", F.size(words(F.col("text"), f"[{SPACES}]+")).cast("long").alias("size"))
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values, at: F.element_at(F.array(*map(F.lit, values)), (at % len(values) + 1).cast("int"))
    sizes = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_at", by_name)
        .withColumns({"weight": pick(weights, F.col("_at")), "drift": pick(drifts, F.col("_at"))})
        .drop("_at")
    )
    sources = _targets(sizes, share, most).withColumnRenamed("source", "_source").drop("weight")
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    placed = running_total(sized, ["source"], F.col("size"), order, "_before").join(
        sources, F.col("source").eqNullSafe(F.col("_source"))
    )
    readings = range(int(-(-most // 1)))
    starts = [F.col("_before") + F.col("source_size") * i for i in readings]
    taken = [F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - s)) for s in starts]
    positions = F.array_compact(
        F.array(*(F.when(s < F.col("target"), position(s / F.col("target"), F.col("drift"))) for s in starts))
    )
    return placed.select(
        *key, "doc_id", "source", "size", "source_size", "target", sum(taken[1:], taken[0]).alias("taken"), positions.alias("positions")
    ).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), F.xxhash64("doc_id"))


def position(used: Column, drift: Column) -> Column:
    """When a source whose weight goes from 1 + ``drift`` to 1 - ``drift`` has given the part ``used`` of its words.

    The integral up to t is (1 + drift) t - drift t^2; this is its inverse.
    """
    rise = F.lit(1.0) + drift
    root = F.sqrt(F.greatest(F.lit(0.0), rise * rise - 4 * drift * used))
    return F.when(F.abs(drift) < 1e-9, used).otherwise(F.abs((rise - root) / (2 * drift)))


def training_order(docs: DataFrame, plan: DataFrame, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The documents as training reads them: a row for each reading in ``plan``, range-sorted by position.

    The columns ``key`` of both must be unique and without nulls. Documents are kept whole. The columns are those
    of ``docs``.
    """
    readings = plan.select(*key, F.explode("positions").alias("_position"))
    return docs.join(readings, list(key)).orderBy("_position").select(*docs.columns)
