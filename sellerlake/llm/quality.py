"""Rejecting documents of poor quality by a cascade of rules.

A document is dropped by the first rule that it breaks, and the rules after it are never run. Which order is
cheapest is measured: on a sample, each rule's time and share of rejections; rules then run by rejections per
second. The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.text_hash import SPACE, split_words, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass
class Counts:
    """What every document is measured by: words, their code points, symbols, repeated lines and word windows."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def count(text: bytes) -> Counts:
    data = np.frombuffer(text, dtype=np.uint8)
    later_bytes = int(((data & 0xC0) == 0x80).sum())  # of characters with more than one
    lines = [line for line in text.split(b"\n") if line.strip()]
    words = split_words(text)[2]
    found, at, times = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 4, dtype=np.int64)
    starts = np.flatnonzero(times[at] > 1) if len(found) else at
    edges[starts] += 1
    edges[starts + 3] -= 1
    return Counts(
        len(words), len(data) - later_bytes - int(SPACE[data].sum()), int(SYMBOLS[data].sum()),
        len(lines) - len(set(lines)), int((np.cumsum(edges) > 0).sum()),
    )


def _odd_word_length(text: bytes, c: Counts) -> bool:
    return not 2 <= c.word_chars / c.n_words <= 15


def _many_symbols(text: bytes, c: Counts) -> bool:
    return c.n_symbols > 0.5 * c.n_words


def _repeated_lines(text: bytes, c: Counts) -> bool:
    return c.n_dup_lines > 0.3 * (text.count(b"\n") + 1)


def _shouting(text: bytes, c: Counts) -> bool:
    return text.count(b"!") > 0.5 * c.n_words


def _few_letters(text: bytes, c: Counts) -> bool:
    """Under half of the code points in words are letters; those beyond ASCII count as such."""
    data = np.frombuffer(text, dtype=np.uint8)
    return int((((data | 32) - 97 < 26) | (data >= 0xC0)).sum()) < 0.5 * c.word_chars


def _broken_off(text: bytes, c: Counts) -> bool:
    """Over three in ten lines end in an ellipsis."""
    lines = text.splitlines()
    return sum(line.rstrip().endswith((b"...", "…".encode())) for line in lines) > 0.3 * len(lines)


def _lists_only(text: bytes, c: Counts) -> bool:
    lines = text.splitlines()
    return sum(line.lstrip().startswith((b"- ", b"* ", "•".encode())) for line in lines) > 0.9 * len(lines)


def _says_little(text: bytes, c: Counts) -> bool:
    """It packs to under a tenth of its size."""
    packer, size = zlib.compressobj(1), 0
    for at in range(0, len(text), 1 << 20):
        size += len(packer.compress(text[at : at + (1 << 20)]))
    return size + len(packer.flush()) < 0.1 * len(text)


RULES: tuple[Callable[[bytes, Counts], bool], ...] = (
    _odd_word_length, _many_symbols, _repeated_lines, _shouting, _few_letters, _broken_off, _lists_only, _says_little,
)


def base_failed(c: Counts) -> bool:
    """Under 50 words, or over half of them in repeated windows of three."""
    return c.n_words < 50 or 100 * c.n_repeat_words > 50 * c.n_words


def order_rules(docs: DataFrame, rules: tuple = RULES, sample: int = 2000) -> tuple:
    """The rules by rejections per second, measured on about ``sample`` documents that pass the base checks."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                counts = count(text or b"")
                if not base_failed(counts):
                    for i, rule in enumerate(rules):
                        began = time.perf_counter()
                        rejected[i] += rule(text, counts)
                        seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(seconds), pa.array(rejected)], ["rule", "s", "n"])

    part = min(1.0, sample / max(1, docs.count()))
    found = docs.select("text").sample(part, seed=1).mapInArrow(measured, "rule long, s double, n long")
    gain = {r["rule"]: (r["n"] + 0.1) / (r["s"] + 1e-9) for r in found.groupBy("rule").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0)))


def judge(docs: DataFrame, rules: tuple | None = None) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every document, from its whole text.

    ``rules`` run in the order given, by default in the order measured on ``docs``. Null and empty texts have no
    words and fail the base checks. Repeated rows are judged each on its own.
    """
    cascade = order_rules(docs) if rules is None else rules

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                c = count(text or b"")
                failed = base_failed(c)
                rows.append((*vars(c).values(), failed, not failed and not any(rule(text, c) for rule in cascade)))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = ["doc_id", *Counts.__annotations__, "base_failed", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    counts = ", ".join(f"{name} long" for name in Counts.__annotations__)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judged, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean")
