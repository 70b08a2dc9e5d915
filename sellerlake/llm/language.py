"""Telling the language of texts: first the family, then the language within it.

Every choice is made by linear support vector machines, one for each pair of classes, on hashed runs of two and
three bytes. Closely related languages are thus told apart by machines that have seen nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from sellerlake.llm.common import broadcast_if_small, stored

UNDETERMINED = "und"
#: Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
BITS = 12


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte runs: a vector of length one."""
    data, counts = text.lower(), np.zeros(1 << BITS)
    for at in range(0, len(data), 1 << 20):  # in blocks, so that a long text needs no more memory
        b = np.frombuffer(data[max(0, at - 2) : at + (1 << 20)], dtype=np.uint8).astype(np.uint32)
        pairs = b[:-1] * np.uint32(256) + b[1:]
        triples = pairs[:-1] * np.uint32(256) + b[2:] + np.uint32(1 << 24)
        for runs in (pairs, triples):
            counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def separate(x: np.ndarray, positive: np.ndarray, strength: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine, by subgradient steps; both classes count the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    w = mean = np.zeros(x.shape[1], dtype=np.float32)
    for t in range(1, rounds + 1):
        wrong = y * (x @ w) < 1
        w = w - (strength * w - (y * share * wrong) @ x) / (strength * (t + 10))
        w = w * min(1.0, strength**-0.5 / max(1e-9, float(np.linalg.norm(w))))
        mean = mean + (w - mean) * (2 / (t + 1))
    return mean[:-1], float(mean[-1])


@dataclass
class Choice:
    """One machine for each pair of classes; the class that wins most pairs is chosen."""

    classes: list[str]
    machines: list[tuple[int, int, np.ndarray, float]]

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        classes = sorted(set(labels))
        machines = []
        for i, j in combinations(range(len(classes)), 2):
            rows = np.isin(labels, [classes[i], classes[j]])
            machines.append((i, j, *separate(x[rows], labels[rows] == classes[i])))
        return cls(classes, machines)

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The class, and how sure its closest pair was, from 0.5 to 1."""
        wins, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for i, j, w, offset in self.machines:
            margin = float(w @ x) + offset
            best = i if margin >= 0 else j
            sure = 1 / (1 + np.exp(-2 * min(abs(margin), 300.0)))
            wins[best] += 1 + sure / len(self.classes) ** 2
            least[best] = min(least[best], sure)
        best = int(wins.argmax())
        return self.classes[best], float(min(least[best], 1.0))


@dataclass
class Model:
    family: Choice
    within: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str | None, float]:
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        if not self.family.classes:
            return None, 0.0
        x = features(text.encode())
        family, sure = self.family.decide(x)
        language, also = self.within[family].decide(x)
        return language, min(sure, also)


def train(docs: DataFrame, per_language: int = 400) -> Model:
    """Learns from ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    The sample is drawn by a hash of the text. Rows without a language (null or ``und``) or text are passed over;
    with none left, the model knows no language.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t).tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(x, pa.binary())], ["lang", "x"])

    known = docs.where((F.col("lang") != UNDETERMINED) & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("h"))
    hashes = stored(known.select("lang", "h"), "text-hashes")
    # Hashes are spread evenly, so the lowest share of them holds enough: no language is ranked as a whole.
    share = hashes.groupBy("lang").agg((4.0 * per_language / F.approx_count_distinct("h")).alias("share"))
    share = broadcast_if_small(stored(share, "language-shares"), 100)
    low = hashes.join(share, "lang").where((F.col("h") / float(1 << 64) + 0.5) <= F.col("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    drawn = low.select("lang", "h").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language)
    drawn = drawn.select("lang", "h")
    rows = (
        known.join(F.broadcast(drawn), ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", "text")
        .mapInArrow(vectors, "lang string, x binary").collect()
    )
    rows = sorted(rows, key=lambda r: (r["lang"], bytes(r["x"])))
    x = np.array([np.frombuffer(r["x"], dtype=np.float32) for r in rows]).reshape(len(rows), 1 << BITS)
    languages = np.array([r["lang"] for r in rows], dtype=object)
    families = np.array([family_of(r["lang"]) for r in rows], dtype=object)
    return Model(
        Choice.learn(x, families),
        {f: Choice.learn(x[families == f], languages[families == f]) for f in sorted(set(families))},
    )


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    Null and empty texts and those without a letter are undetermined (``und``) with score 0. If the model knows no
    language, ``lang_pred`` is null for all others. Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predicted, schema)
