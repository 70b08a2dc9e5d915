"""Dropping lines that occur in many documents.

Line keys are kept as sorted runs on levels, as a log-structured table keeps its rows. Each batch of documents
leaves out the keys already known to be common (an anti-join with the runs), and adds the rest as a run of its
own. When a level is full its runs are merged into one on the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import SPACES, broadcast_if_small, lower_ascii, stored

KEY = ["h1", "h2"]


def lines_of(text: Column) -> Column:
    """The lines of a text between newlines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Document counts of line keys, in sorted runs. ``common`` holds the keys that reached ``documents``."""

    def __init__(self, documents: int, fan_out: int = 2) -> None:
        self.documents, self.fan_out = documents, fan_out
        self.levels: list[list[DataFrame]] = [[]]
        self.common: DataFrame | None = None

    def add(self, batch: DataFrame) -> None:
        """Counts the keys of a batch of (key, doc_id) rows. A document's lines must all be in one batch."""
        fresh = batch if self.common is None else batch.join(self.common, KEY, "left_anti")
        run = fresh.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("n"))
        self.levels[0].append(stored(run.sortWithinPartitions(*KEY), "line-run"))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_out:
                self.compact(level)

    def compact(self, level: int) -> None:
        """Merges the runs up to ``level`` into one on the next; keys that are common by now leave them for good."""
        runs = [run for part in self.levels[: level + 1] for run in part]
        if not runs:
            return
        merged = reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n").alias("n"))
        merged = stored(merged.sortWithinPartitions(*KEY), "line-run")
        found = merged.where(F.col("n") >= self.documents).select(*KEY)
        self.common = found if self.common is None else self.common.unionByName(found)
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[: level + 1] = [[] for _ in range(level + 1)]
        self.levels[level + 1].append(merged.where(F.col("n") < self.documents))


def drop_common_lines(docs: DataFrame, documents: int = 10, batches: int = 4) -> DataFrame:
    """Documents without the lines whose key occurs in at least ``documents`` documents.

    A key is the line without spaces at both ends, A to Z in lower case; a line with an empty key is never
    dropped. Returns ``doc_id``, ``text`` (null becomes empty), ``n_lines`` before dropping and ``n_dropped``.
    Rows that repeat an id count as one document; texts without an id each count as one of their own.
    Documents are counted in ``batches`` batches, all of them.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    key = F.btrim(F.col("line"), F.lit(SPACES))
    lines = (
        rows.select("doc_id", "text_hash", F.posexplode(lines_of(lower_ascii(F.col("text")))).alias("at", "line"))
        .where(key != "")
        .select("doc_id", "text_hash", "at", F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"))
        .withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches)))
    )
    lines = stored(lines, "lines")
    runs = LineRuns(documents)
    for batch in range(batches):
        part = lines.where(F.col("batch") == batch)
        runs.add(part.select(*KEY, F.coalesce(F.col("doc_id").cast("string"), F.col("text_hash").cast("string")).alias("doc_id")))
    runs.compact(len(runs.levels) - 1)
    common = broadcast_if_small(stored(runs.common, "common-lines"), 96)
    drops = (
        lines.join(common, KEY)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("at").alias("_drops"))
    )
    split = rows.join(
        drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left"
    ).select("doc_id", "_drops", lines_of(F.col("text")).alias("_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drops"))
    return split.select(
        "doc_id",
        F.when(F.col("_drops").isNull(), F.array_join("_lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
        .alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )
