"""From raw documents to training shards.

``STAGES`` are applied in order; each takes (spark, docs, folder), and what it returns is written as Parquet
and read again as the next one's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import decontaminate, language, mixing, near_duplicates, sharding
from sellerlake.llm.common import FILE_ROW, broadcast_if_small, stored, with_file_rows
from sellerlake.session import configure
from sellerlake.sources.tables import table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter, which have no language, and fills in languages that are missing.

    They stay missing if no document of the folder states one.
    """
    found = language.identify(docs, language.train(table(spark, folder, "documents")))
    return found.where(~F.col("lang_pred").eqNullSafe(language.UNDETERMINED)).select(
        *(F.coalesce("lang", "lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, and all documents without an id."""
    ids = near_duplicates.group(docs).where("doc_id is not null").groupBy("doc_id", "kept").agg(F.count("*").alias("n"))
    # Most documents stay as they are. Only the ids of the others are looked up, so that few texts need to move.
    others = stored(ids.where("n > 1 or not kept"), "other-ids")
    once = docs.join(broadcast_if_small(others.select("doc_id"), 84), "doc_id", "left_anti")
    # Of rows that repeat an id, the first by their values stays.
    repeated = docs.join(broadcast_if_small(others.where("kept").select("doc_id"), 84), "doc_id", "left_semi")
    first = repeated.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return once.select(*docs.columns).unionByName(first.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    # The text alone decides, so its hash stands for the id, which may be missing or repeated.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontaminate.find_items(texts, table(spark, folder, "benchmark")).where(F.size("hits") > 0)
    return docs.join(leaks.select(F.col("doc_id").alias("_leak")), F.xxhash64("text") == F.col("_leak"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the documents in training order, each as often as its source's target takes it."""
    rows = with_file_rows(docs)
    # Documents without an id take their turn by a hash of the text.
    own = F.xxhash64("text").try_cast(docs.schema["doc_id"].dataType)
    named = rows.withColumn("doc_id", F.coalesce("doc_id", own))
    return mixing.training_order(rows, mixing.curriculum(named, key=FILE_ROW), key=FILE_ROW).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals the documents into 16 shards, each in training order."""
    return sharding.assign_shards(docs, 16, as_written=True)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded documents of a data folder; each stage's result is kept in the shared folder."""
    docs = table(configure(spark), folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
