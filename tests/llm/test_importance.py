"""The importance draw against plain Python over the same rows, made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sellerlake.llm import importance
from tests.llm.conftest import prose

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text: str | None, longest: int) -> tuple[int, Counter]:
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))
    return len(w), Counter(zlib.crc32(" ".join(w[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(w) - n + 1))


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks(spark, docs, rows, nothing, longest):
    target = [(1, rows[3][1].upper() + "!"), (2, None), (3, rows[5][1][:90])]
    table = spark.createDataFrame(target, "item_id long, text string")
    found = [(row[0], *runs(row[1], longest)) for row in rows]
    here, there = Counter(), Counter()
    for _, _, counts in found:
        here.update(counts)
    for _, text in target:
        there.update(runs(text, longest)[1])
    s, t = here.total(), there.total()
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * (s + 500) / ((here[b] + 1) * (t + 500))))
    want = []
    for i, n, counts in found:
        weight = sum(gain(b) * k for b, k in counts.items())
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([i, counts.total(), weight, score, None, n])
    able = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: 30 * len(able) // 100]):
        row[4] = rank + 1
    got = importance.resample(docs, table, percent=30, longest=longest, buckets=500)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[:5]) for r in want)
    assert importance.resample(nothing, table).count() == 0
    assert importance.resample(docs, table.limit(0), percent=100).where("rank is not null").count() == len(able)


def test_the_draw_resembles_the_target(spark):
    a, b = prose(1, 50), prose(2, 50)
    text = lambda i: " ".join(np.random.default_rng(i).choice(a if i % 10 == 0 else b, 40))
    table = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string")
    drawn = importance.resample(table, spark.createDataFrame([(" ".join(a * 5),)], "text string")).where("rank is not null")
    assert drawn.where("doc_id % 10 = 0").count() == drawn.count() == 100


def test_blocks_of_a_text_count_the_same(monkeypatch):
    text = " ".join(prose(4, 200)).encode()
    whole = importance.bucket_counts(text, 300, 3)
    monkeypatch.setattr(importance, "BLOCK", 9)
    parts = importance.bucket_counts(text, 300, 3)
    assert whole[0] == parts[0] == 200 and (whole[1] == parts[1]).all()


def test_planes_sum_to_exact_weights():
    pick = np.random.default_rng(1)
    counts, gains = pick.integers(0, 5000, 777), pick.integers(-9000, 9000, 777)
    found = importance.weight(importance.planes(counts, 13), importance.planes(gains, 15))
    assert found == int(counts @ gains)
