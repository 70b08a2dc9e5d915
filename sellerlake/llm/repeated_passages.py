"""Removing passages that occur more than once in the corpus.

A passage is ``LENGTH`` or more words. Short anchors are hashed only at positions whose remainder by ``PERIOD``
lies in a difference cover: for any two positions there is a shift under ``PERIOD`` that brings both onto the
cover. Two copies of a passage therefore share an aligned anchor wherever they stand. Around repeated anchors the
match is extended to whole windows, which are confirmed by two hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import broadcast_if_small, stored
from sellerlake.llm.text_hash import mixed, split_words, windows

PERIOD = 21
#: Every remainder modulo 21 but 0 is a difference of two of these in exactly one way.
COVER = np.isin(np.arange(PERIOD), [0, 1, 4, 14, 16])


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _flat(rows: list, at: list[np.ndarray], **hashes: list[np.ndarray]) -> pa.RecordBatch:
    """One record for each position of each row, with its hashes."""
    joined = lambda parts, kind: pa.array(np.concatenate([np.zeros(0, dtype=kind), *parts]).astype(kind))
    ids = np.repeat(np.array(rows, dtype=np.int64), [len(a) for a in at])
    columns = [joined(parts, f"i{parts[0].itemsize}" if parts else "i8") for parts in hashes.values()]
    return pa.RecordBatch.from_arrays([pa.array(ids), joined(at, "i4"), *columns], ["row", "at", *hashes])


def _candidates(marks: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` words that hold a repeated anchor at their first ``PERIOD`` positions."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(marks - PERIOD + 1, 0), 1)
    np.add.at(edges, marks + 1, -1)
    return np.flatnonzero(np.cumsum(edges)[: max(0, n_words - length + 1)])


def remove_repeated(docs: DataFrame, length: int = 35) -> DataFrame:
    """Documents without the words of passages that are repeated anywhere in the corpus.

    A word goes if a window of ``length`` consecutive words covers it whose words, in order, also start at
    another place, in the same document or another. Windows are judged on the texts as given. ``length`` must
    exceed ``PERIOD``. Returns ``doc_id``, ``text`` (the words kept, joined by one space), ``n_words`` before and
    ``n_removed``. Null and empty texts have no words. Repeated rows repeat each other's passages.
    """
    anchor = length - PERIOD + 1
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, hashes = [], []
            for text in _texts(batch):
                words = split_words(text)[2]
                found = windows(words, anchor) if len(words) >= length else words[:0]
                on = np.flatnonzero(COVER[np.arange(len(found)) % PERIOD])
                at.append(on)
                hashes.append(found[on].view(np.int64))
            yield _flat(batch.column("row").to_pylist(), at, hash=hashes)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, hashes, checks = [], [], []
            for text, marks in zip(_texts(batch), batch.column("marks")):
                words = split_words(text)[2]
                starts = _candidates(marks.values.to_numpy(), len(words), length)
                at.append(starts)
                hashes.append(windows(words, length)[starts].view(np.int64))
                checks.append(windows(mixed(words), length)[starts].astype(np.uint32).view(np.int32))
            yield _flat(batch.column("row").to_pylist(), at, hash=hashes, check=checks)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, marks, single in zip(_texts(batch), batch.column("marks"), batch.column("single")):
                starts, ends, words = split_words(text)
                keep = np.ones(len(words), dtype=bool)
                if marks.is_valid:
                    repeated = _candidates(marks.values.to_numpy(), len(words), length)
                    if single.is_valid:
                        repeated = np.setdiff1d(repeated, single.values.to_numpy(), assume_unique=True)
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    edges[repeated] += 1
                    edges[repeated + length] -= 1
                    keep = np.cumsum(edges)[:-1] == 0
                kept.append(b" ".join([text[s:e] for s, e in zip(starts[keep].tolist(), ends[keep].tolist())]))
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    at_cover = rows.select("row", "text").mapInArrow(anchors, "row long, at int, hash long")
    repeated = at_cover.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    repeated = broadcast_if_small(stored(repeated, "repeated-anchors"), 84)
    marks = stored(at_cover.join(repeated, "hash").groupBy("row").agg(F.collect_set("at").alias("marks")), "anchor-marks")
    # Few candidates turn out to be single. A count of one comes with the window's own place, so no join is needed.
    single = (
        rows.select("row", "text").join(marks, "row")
        .mapInArrow(extended, "row long, at int, hash long, check int")
        .groupBy("hash", "check").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("at").alias("at")).where("n = 1")
        .groupBy("row").agg(F.collect_list("at").alias("single"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(marks, "row", "left").join(single, "row", "left").select("doc_id", "text", "marks", "single")
        .mapInArrow(removed, f"doc_id {kind}, text string, n_words long, n_removed long")
    )
