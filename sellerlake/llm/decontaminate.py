"""Finding benchmark passages in documents.

A set join with a prefix filter. Every benchmark window is a set of word shingles that must all occur in a
document that holds it. It is therefore enough to join the shingle of each window that is rarest in the
corpus. What it finds is placed by the shingle's position in the window, and confirmed word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import broadcast_if_small, lower_ascii, stored, words

#: What separates words once A to Z are in lower case: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    return words(lower_ascii(text), SEPARATORS)


def _shingles(tokens: str, length: int) -> Column:
    """The hash of the ``length`` words from each position on (of fewer at the very end)."""
    return F.transform(F.col(tokens), lambda w, i: F.xxhash64(w, *(F.get(tokens, i + k) for k in range(1, length))))


def windows_of(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of the items: ``phrase``, its length ``n`` and the ``items`` that hold it."""
    split = items.select(F.col("item_id").cast("string").alias("item"), item_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    cut = split.where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("start"))
    phrase = cut.select("item", F.slice("w", F.col("start"), F.lit(window)).alias("w"))
    return phrase.groupBy(F.array_join("w", " ").alias("phrase")).agg(
        F.first(F.size("w")).alias("n"), F.collect_set("item").alias("items")
    )


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """Which benchmark items each document repeats, and where.

    A window is ``window`` consecutive words of an item; an item with fewer words is one window. Returns
    ``doc_id``, ``n_words``, ``hits`` (positions of the words inside any window found) and ``items`` (ids, as
    sorted strings) for every row of ``docs``. Null and empty texts have no words and no hits; items without
    words match nothing. Rows that repeat an id are judged each by its own text.
    """
    windows = stored(windows_of(items, window), "benchmark-windows")
    parts = windows.select("phrase", "n", F.split("phrase", " ").alias("w"), F.least(F.col("n"), F.lit(shingle)).alias("size"))
    lengths = sorted(r[0] for r in parts.select("size").distinct().collect())  # 1 to ``shingle``
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), item_words(F.col("text")).alias("w"))

    needed, found = [], []
    for size in lengths:
        own = parts.where(F.col("size") == size).select("phrase", "n", F.posexplode(_shingles("w", size)).alias("offset", "shingle"))
        own = stored(own.where(F.col("offset") <= F.col("n") - size).withColumn("size", F.lit(size)), "benchmark-shingles")
        all_own = broadcast_if_small(stored(own.select("shingle").distinct(), "benchmark-shingle-set"), 84)
        at = tokens.select("doc_id", "text_hash", F.posexplode_outer(_shingles("w", size)).alias("at", "shingle"))
        needed.append(own)
        found.append(at.join(all_own, "shingle").withColumn("size", F.lit(size)))
    if not lengths:
        return docs.select(
            "doc_id", F.size(item_words(F.col("text"))).cast("long").alias("n_words"),
            F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"),
        )
    matches = stored(reduce(DataFrame.unionByName, found), "benchmark-matches")

    counts = matches.groupBy("size", "shingle").agg(F.count("*").alias("rarity"))
    rarest = (
        reduce(DataFrame.unionByName, needed)
        .join(counts, ["size", "shingle"], "left")
        .groupBy("phrase", "n", "size")
        .agg(F.min(F.struct(F.coalesce("rarity", F.lit(0)).alias("rarity"), "offset", "shingle")).alias("prefix"))
        .where(F.col("prefix.rarity") > 0)  # a shingle that the corpus lacks rules its windows out
        .select("phrase", "n", "size", F.col("prefix.offset").alias("offset"), F.col("prefix.shingle").alias("shingle"))
        .join(windows.select("phrase", "items"), "phrase")
    )
    rarest = broadcast_if_small(stored(rarest, "benchmark-prefixes"), 256)
    start = F.col("at") - F.col("offset")
    candidates = (
        matches.join(rarest, ["size", "shingle"])
        .where(start >= 0)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set(F.struct(start.alias("start"), "n", "phrase", "items")).alias("_found"))
    )
    candidates = broadcast_if_small(stored(candidates, "benchmark-candidates"), 4096)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    confirmed = F.filter("_found", lambda c: F.array_join(F.slice("w", c["start"] + 1, c["n"]), " ") == c["phrase"])
    checked = tokens.join(candidates, same, "left").select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.coalesce(confirmed, F.array()).alias("_found")
    )
    covered = F.transform("_found", lambda c: F.sequence(c["start"], c["start"] + c["n"] - 1))
    return checked.select(
        "doc_id", "n_words",
        F.array_distinct(F.flatten(covered)).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten("_found.items"))).alias("items"),
    )
