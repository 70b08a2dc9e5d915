"""The corpus operators applied to the tables of a data folder, with the parameters used in production.

Each job is a function of a session and a folder. Where an operator returns texts or positions, the job
reports their counts and a digest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import byte_pairs, conversations, decontaminate, importance, language, line_dedup, mixing
from sellerlake.llm import quality, secret_scan, sharding, url_filter
from sellerlake.llm import near_duplicates as near
from sellerlake.llm import repeated_passages as passages
from sellerlake.session import configure
from sellerlake.sources.tables import table

#: Host and path rules that stand above the URL model, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(configure(spark), folder, "documents")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words inside benchmark passages and the items they come from."""
    found = decontaminate.find_items(_documents(spark, folder), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the URL model."""
    model = url_filter.UrlFilter().fit(url_filter.labelled_urls(configure(spark)))
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES, model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training plan over all documents: words taken from each and when."""
    return mixing.curriculum(_documents(spark, folder))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those dropped as common to ten or more documents, and a digest of the rest."""
    kept = line_dedup.drop_common_lines(_documents(spark, folder), documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 16 shards, and its shard if there were 17."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, those inside passages of 35 words that occur elsewhere, and a digest of the rest."""
    kept = passages.remove_repeated(_documents(spark, folder), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to; the first of a group is kept."""
    return near.group(_documents(spark, folder), percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether the quality rules keep it."""
    return quality.judge(_documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state one."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = _documents(spark, folder).withColumn("held_out", held_out)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, as digests, with the documents that hold them."""
    model = secret_scan.train(secret_scan.labelled_findings(configure(spark)))
    found = secret_scan.find_secrets(_documents(spark, folder), model)
    return found.select("doc_id", "at", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("secret_sha256"), "score")


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, counted and as a digest, and a digest of the bytes they decode to.

    ``tokenizers`` is the folder of the vocabulary files, by default that of the variable ``TOKENIZER_DIR``.
    """
    ranks = byte_pairs.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode(byte_pairs.encode(_documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, the cheapest edits that mend its order of roles, and a digest of what they leave.

    A conversation of which nothing is left has the digest of an empty text.
    """
    report, repaired = conversations.repair(turns)
    digests = conversations.digests(repaired).select(F.col("conv_id").alias("_id"), "sha256")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return importance.resample(_documents(spark, folder), table(spark, folder, "benchmark"), percent=10)
