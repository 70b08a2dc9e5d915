"""Operators on small rows built here, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.operators.allocate import allocate
from sellerlake.operators.asof import asof_join
from sellerlake.operators.dedup import latest_per_key
from sellerlake.operators.ordinal import ordinal_within
from sellerlake.operators.windows import change_from_previous


def test_ordinal_within_splits_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # one buyer holds most rows; creation times repeat and some are unknown
        buyer = "hot" if i % 3 else f"b{i % 17}"
        t = None if i % 97 == 0 else rnd.randint(0, 50)
        rows.append((f"o{i:05d}", buyer, t))
    rows.append(("n1", None, 3))
    rows.append(("n2", None, None))
    df = spark.createDataFrame(rows, "order_sn string, buyer string, t int")
    got = {
        r["order_sn"]: r["seq"]
        for r in ordinal_within(
            df, ["buyer"], F.floor(F.col("t") / 7), [F.col("t").asc_nulls_last(), F.col("order_sn").asc()], "seq"
        ).collect()
    }
    want = {}
    by_buyer = {}
    for o, b, t in rows:
        by_buyer.setdefault(b, []).append((t is None, t or 0, o))
    for items in by_buyer.values():
        for i, (_, _, o) in enumerate(sorted(items), start=1):
            want[o] = i
    assert got == want


def test_latest_per_key_prefers_newest_load_then_date_then_text(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [
        ("a", "{\"v\":1}", dt.date(2025, 1, 1), t1),
        ("a", "{\"v\":2}", dt.date(2025, 1, 1), t2),
        ("a", "{\"v\":3}", None, t2),
        ("b", "{\"v\":1}", None, t1),
        ("b", "{\"v\":2}", None, t1),
        ("b", "{\"v\":2}", None, t1),
        ("c", "{\"v\":9}", dt.date(2025, 1, 1), None),
        ("c", "{\"v\":1}", None, t1),
    ]
    df = spark.createDataFrame(rows, "k string, raw_data string, extraction_date date, loaded_at timestamp")
    got = {r["k"]: r["raw_data"] for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"a": "{\"v\":2}", "b": "{\"v\":2}", "c": "{\"v\":1}"}


def test_asof_join_picks_interval_and_breaks_same_day_ties(spark):
    facts = spark.createDataFrame(
        [(1, "A", dt.date(2025, 1, 5)), (2, "A", dt.date(2025, 2, 1)), (3, "A", dt.date(2024, 12, 31)),
         (4, "B", dt.date(2025, 3, 1)), (5, None, dt.date(2025, 3, 1)), (6, "Z", dt.date(2025, 3, 1))],
        "id int, sku string, d date",
    )
    history = spark.createDataFrame(
        [("A", dt.date(2025, 1, 1), Decimal("1.0"), dt.datetime(2025, 1, 1, 9)),
         ("A", dt.date(2025, 2, 1), Decimal("2.0"), dt.datetime(2025, 2, 1, 9)),
         ("A", dt.date(2025, 2, 1), Decimal("3.0"), dt.datetime(2025, 2, 1, 10)),
         ("B", dt.date(2025, 1, 1), Decimal("5.0"), None),
         ("B", dt.date(2025, 1, 1), Decimal("4.0"), None),
         (None, dt.date(2025, 1, 1), Decimal("9.0"), None)],
        "sku string, start date, cost decimal(20,9), changed timestamp",
    )
    out = asof_join(
        facts, history, F.col("sku"), F.col("d"), "sku", "start",
        [F.col("changed").desc_nulls_last(), F.col("cost").desc_nulls_last()], ["cost"],
    )
    got = {r["id"]: r["cost"] for r in out.collect()}
    assert got == {1: Decimal("1.0"), 2: Decimal("3.0"), 3: None, 4: Decimal("5.0"), 5: None, 6: None}


def test_allocate_rounds_half_away_and_leaves_zero_totals_null(spark):
    rows = [("o1", Decimal("10.00"), Decimal("1.00")), ("o1", Decimal("10.00"), Decimal("2.00")),
            ("o2", Decimal("5.00"), Decimal("0.00")), ("o3", Decimal("-3.00"), Decimal("1.00")),
            ("o3", Decimal("-3.00"), Decimal("1.00")), ("o4", Decimal("7.00"), None)]
    df = spark.createDataFrame(rows, "o string, amount decimal(18,2), w decimal(18,2)")
    got = sorted((r["o"], r["w"], r["share"]) for r in allocate(df, ["o"], "amount", "w", "share").collect())
    assert got == [
        ("o1", Decimal("1.00"), Decimal("3.33")), ("o1", Decimal("2.00"), Decimal("6.67")),
        ("o2", Decimal("0.00"), None),
        ("o3", Decimal("1.00"), Decimal("-1.50")), ("o3", Decimal("1.00"), Decimal("-1.50")),
        ("o4", None, None),
    ]


def test_change_from_previous_uses_nearest_earlier_snapshot(spark):
    rows = [(1, "k", dt.date(2025, 1, 6), 10), (1, "k", dt.date(2025, 1, 20), 15), (1, "k", dt.date(2025, 1, 27), 0),
            (1, "k", dt.date(2025, 2, 3), 5), (2, "k", dt.date(2025, 1, 13), None), (2, "k", dt.date(2025, 1, 20), 4)]
    df = spark.createDataFrame(rows, "item bigint, kw string, snap date, vol bigint")
    out = change_from_previous(df, ["item", "kw"], "snap", "vol", previous="prev", delta="delta", percent="pct")
    got = sorted((r["item"], r["snap"], r["prev"], r["delta"], r["pct"]) for r in out.collect())
    assert got == [
        (1, dt.date(2025, 1, 6), None, None, None),
        (1, dt.date(2025, 1, 20), 10, 5, Decimal("50.0")),
        (1, dt.date(2025, 1, 27), 15, -15, Decimal("-100.0")),
        (1, dt.date(2025, 2, 3), 0, 5, None),
        (2, dt.date(2025, 1, 13), None, None, None),
        (2, dt.date(2025, 1, 20), None, None, None),
    ]
