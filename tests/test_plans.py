"""Plans on small rows built here: windows, slices, set differences, amortisation and the run log."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sellerlake.operators.sets import missing_from
from sellerlake.plans import refresh, reports


def test_refresh_window_bounds_use_fixed_offset():
    low, high = refresh.window_bounds(as_of=dt.date(2026, 3, 31), days=30)
    assert low == dt.datetime(2026, 3, 1, 3, tzinfo=dt.timezone.utc)
    assert high == dt.datetime(2026, 3, 31, 3, tzinfo=dt.timezone.utc)
    low, high = refresh.window_bounds(as_of=dt.date(2026, 3, 31), start=dt.date(2026, 1, 1), end=dt.date(2026, 1, 2))
    assert (low.day, high.day, high.hour) == (1, 3, 3)
    with pytest.raises(ValueError):
        refresh.window_bounds(start=dt.date(2026, 1, 5), end=dt.date(2026, 1, 1))
    with pytest.raises(ValueError):
        refresh.window_bounds(as_of=dt.date(2026, 1, 5), start=dt.date(2026, 1, 1), end=dt.date(2026, 1, 5))


def test_refresh_window_filters_on_payload_creation_time(spark):
    def order(sn, epoch):
        body = "{}" if epoch is None else '{"create_time": %d}' % epoch
        return (sn, body, None, None)

    start = int(dt.datetime(2026, 3, 1, 3, tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime(2026, 3, 31, 3, tzinfo=dt.timezone.utc).timestamp())
    rows = [order("a", start), order("b", start - 1), order("c", end - 1), order("d", end), order("e", None),
            order("a", start)]
    df = spark.createDataFrame(rows, "order_sn string, raw_data string, extraction_date date, loaded_at timestamp")
    kept = sorted(r[0] for r in refresh.refresh_window(df, as_of=dt.date(2026, 3, 31), days=30).collect())
    assert kept == ["a", "a", "c"]


def test_slice_date_ranges(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), dt.date(2026, 1, 31)), (2, dt.date(2026, 2, 1), dt.date(2026, 2, 1)),
         (3, dt.date(2026, 3, 2), dt.date(2026, 3, 1))],
        "id int, start date, end date",
    )
    got = sorted((r["id"], r["slice_start"], r["slice_end"]) for r in refresh.slice_date_ranges(df, 15).collect())
    assert got == [
        (1, dt.date(2026, 1, 1), dt.date(2026, 1, 15)), (1, dt.date(2026, 1, 16), dt.date(2026, 1, 30)),
        (1, dt.date(2026, 1, 31), dt.date(2026, 1, 31)), (2, dt.date(2026, 2, 1), dt.date(2026, 2, 1)),
    ]


def test_missing_from_with_and_without_null_equality(spark):
    left = spark.createDataFrame([("t", "a"), ("t", None), ("u", "b")], "t string, c string")
    right = spark.createDataFrame([("t", "a"), ("t", None)], "t string, c string")
    assert sorted(map(tuple, missing_from(left, right, ["t", "c"]).collect()), key=str) == [("t", None), ("u", "b")]
    assert [tuple(r) for r in missing_from(left, right, ["t", "c"], null_equal=True).collect()] == [("u", "b")]


def test_amortize_gives_leftover_cents_to_the_last_month(spark):
    day = dt.date(2026, 1, 15)
    rows = [(1, day, 3, "100.00"), (2, day, 3, "-100.00"), (3, day, 3, "0.02"), (4, None, 3, "1.00"), (5, day, 0, "1.00")]
    df = spark.createDataFrame(
        [(i, "comum", "x", "y", start, n, Decimal(total)) for i, start, n, total in rows],
        "contrato_id long, canal string, categoria string, descricao string, inicio date, meses long, valor_total decimal(18,2)",
    )
    got = {}
    for r in reports.amortize(df).orderBy("contrato_id", "parcela").collect():
        got.setdefault(r["contrato_id"], []).append(str(r["valor"]))
        assert r["competencia"] == dt.date(2026, r["parcela"], 1)
    assert got == {1: ["33.33", "33.33", "33.34"], 2: ["-33.33", "-33.33", "-33.34"], 3: ["0.00", "0.00", "0.02"]}


def test_run_log_summary(spark):
    at = dt.datetime(2026, 6, 30, 12)
    rows = [("a", at - dt.timedelta(days=1), True, 1, 2.25), ("a", at - dt.timedelta(days=2), False, 0, 1.0),
            ("b", at - dt.timedelta(days=3), True, None, 0.5), ("b", at - dt.timedelta(days=31), True, 5, 9.0),
            ("c", at + dt.timedelta(hours=1), True, 1, 1.0)]
    log = spark.createDataFrame(rows, "agent string, started_at timestamp, had_finding boolean, tickets_opened int, minutes double")
    got = [tuple(r) for r in reports.run_log_summary(log, at).collect()]
    assert got == [("a", 2, 1, 1, Decimal("3.3")), ("b", 1, 1, 0, Decimal("0.5"))]


def test_rebuild_comparison_matches_null_keys_and_counts_new_nulls(spark):
    cur = spark.createDataFrame([("o1", 1, None, dt.datetime(2026, 1, 1)), ("o2", 2, 0, dt.datetime(2026, 1, 1))],
                                "order_sn string, item_id int, model_id int, loaded_at timestamp")
    cand = spark.createDataFrame([("o1", 1, None, None), ("o2", 2, 0, dt.datetime(2026, 1, 1)),
                                  ("o3", 3, 0, None), ("o3", 3, 0, None)],
                                 "order_sn string, item_id int, model_id int, loaded_at timestamp")
    row = reports.rebuild_comparison(cur, cand, ["order_sn", "item_id", "model_id"], "loaded_at").first()
    assert tuple(row) == (2, 4, 3, 2)
