"""Drawing documents by importance, so that the sample resembles a target corpus.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more often the target fills it than
the documents do, and a document's weight is the sum of its buckets' gains. Weights are summed bit by bit: the counts
of a document are bit planes over all buckets, and so are the gains. Where a plane of counts and a plane of gains
overlap, each common bit counts for the product of the planes' powers of two, so weights are exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import numbered, stored

#: A to Z in lower case, and a space for every ASCII character but digits and letters.
WORDS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Bytes of a text that are split into words at once.
BLOCK = 1 << 20


def _blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    text, at = text.translate(WORDS), 0
    while (end := text.find(b" ", at + BLOCK)) >= 0:
        yield text[at:end].split()
        at = end
    yield text[at:].split()


def bucket_counts(text: bytes, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and how many runs of 1 to ``longest`` words fall into each bucket."""
    n_words, runs, last = 0, Counter(), []
    for words in _blocks(text):
        n_words += len(words)
        runs.update(words)
        for n in range(2, longest + 1):  # runs that end in this block
            tail = last[len(last) - n + 1 :] + words if len(last) >= n - 1 else last + words
            runs.update(map(b" ".join, zip(*(tail[i:] for i in range(n)))))
        last = (last + words)[-(longest - 1) :] if longest > 1 else []
    at = np.array([zlib.crc32(run) % buckets for run in runs], dtype=np.int64)
    counts = np.zeros(buckets, dtype=np.int64)
    np.add.at(counts, at, np.array(list(runs.values()), dtype=np.int64))
    return n_words, counts


def planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of the values, negative ones in two's complement: for each bit a map of all values."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype=np.int64)
    padded[: len(values)] = values
    return np.packbits((padded >> np.arange(bits)[:, None] & 1).astype(np.uint8), axis=1).view(np.uint64)


def weight(counts: np.ndarray, gains: np.ndarray) -> int:
    """The sum of count times gain over all buckets, from planes of both; the last plane of gains is that of signs."""
    common = np.bitwise_count(counts[:, None, :] & gains[None, :, :]).sum(axis=2, dtype=np.int64)
    powers = 1 << np.arange(len(gains))
    powers[-1] *= -1
    return int((1 << np.arange(len(counts))) @ common @ powers)


def _counted(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the planes of the bucket counts of every row."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, maps = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                n, counts = bucket_counts(text or b"", buckets, longest)
                n_words.append(n)
                n_features.append(int(counts.sum()))
                maps.append(planes(counts, int(counts.max()).bit_length()).tobytes())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(maps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "planes"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_words long, n_features long, planes binary")


def _totals(counted: DataFrame, buckets: int) -> np.ndarray:
    """How many features all rows have in each bucket; every task sends one number a bucket."""
    width = -(-buckets // 64) * 8

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for maps in batch.column("planes").to_pylist():
                bits = np.unpackbits(np.frombuffer(maps, dtype=np.uint8).reshape(-1, width), axis=1, count=buckets)
                for power, plane in enumerate(bits):
                    total += plane.astype(np.int64) << power
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for row in counted.select("planes").mapInArrow(summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains_of(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the documents, rounded down.

    Every bucket counts one feature more than it has.
    """
    n, (s, t) = len(target), (float(documents.sum()), float(target.sum()))
    ratios = [(float(b) + 1) * (s + n) / ((float(a) + 1) * (t + n)) for a, b in zip(documents, target)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draws ``percent`` percent of the documents with ``min_words`` words, the likelier the more they resemble ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Features are runs of 1 to ``longest`` words, A to Z in
    lower case. Returns ``doc_id``, ``n_features``, ``weight`` (in thousandths), ``score`` and ``rank`` of every document.
    The score is the weight plus noise from ``seed`` and id, so that the highest scores are a draw without
    replacement; ``rank`` counts the documents drawn from 1, equal scores by id, and is null for all others.

    Null and empty texts have no features and weigh 0. Repeated rows are drawn each on its own. An empty target makes
    common words weigh less; an empty table gives an empty result.
    """
    counted = stored(_counted(docs, buckets, longest), "bucket-planes")
    wanted = _totals(_counted(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest), buckets)
    gains = gains_of(_totals(counted, buckets), wanted)
    gain_planes = planes(gains, int(np.abs(gains).max()).bit_length() + 1)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [np.frombuffer(m, dtype=np.uint64).reshape(-1, gain_planes.shape[1]) for m in batch.column("planes").to_pylist()]
            columns = [*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array([weight(m, gain_planes) for m in maps], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighted = counted.mapInArrow(weighed, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = numbered(scored.where(able), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_words")
