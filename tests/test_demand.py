"""Demand beside sales, on small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from sellerlake.plans import demand, history


@pytest.fixture(scope="module")
def lines(spark):
    """Order lines; 01:00 UTC on the 2nd is still the 1st in the business zone."""
    at = lambda day, hour=12: dt.datetime(2026, 3, day, hour)
    rows = [
        ("a", 1, "PAID", 2, at(2, 1)), ("a", 1, "PAID", None, at(2, 1)), ("a", 2, "PAID", 1, at(2, 1)), ("a", None, "PAID", 9, at(2, 1)),
        ("b", 1, "SHIPPED", 1, at(5)), ("b", 2, "SHIPPED", 1, at(5)), ("b", 3, "SHIPPED", 4, at(5)), ("c", 1, "PAID", 5, at(9)),
        ("d", 2, "CANCELLED", 7, at(5)), ("d", 3, "CANCELLED", 7, at(5)), ("e", 3, None, 7, at(5)), ("f", 3, "PAID", 1, None),
    ]
    return spark.createDataFrame(rows, "order_sn string, item_id long, order_status string, quantity_purchased long, create_time timestamp")


def test_items_in_the_same_orders(lines):
    # Standing orders: a {1, 2}, b {1, 2, 3}, c {1}, f {3}.
    got = demand.items_bought_together(demand.baskets(lines)).orderBy("item_a", "item_b").collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, 3, 2, 2 * 4 / 6), (1, 3, 1, 3, 2, 4 / 6), (2, 3, 1, 2, 2, 4 / 4)]


def test_searches_beside_sales_of_the_month_before(spark, lines):
    day = lambda d, m=3: dt.date(2026, m, d)
    keywords = spark.createDataFrame(
        [("x", day(5), 1), ("x", day(5), 2), ("x", day(5), 2), ("x", day(9, 4), 1), ("y", day(5), 3), ("x", day(1), 1)], "palavra string, data_snapshot date, item_id long"
    )
    terms = keywords.select("palavra", "data_snapshot").distinct().selectExpr("*", "10L AS volume_busca")
    got = demand.search_demand_vs_sales(keywords, terms, lines).orderBy("palavra", "data_snapshot").collect()
    assert [tuple(r)[:2] + tuple(r)[3:] for r in got] == [
        ("x", day(1), 1, 0, 0), ("x", day(5), 2, 2, 3), ("x", day(9, 4), 1, 0, 0), ("y", day(5), 1, 0, 0),
    ]


def test_ads_claim_more_than_was_sold(spark, lines):
    day = lambda d: dt.date(2026, 3, d)
    rows = [(7, 1, 1, day(1), Decimal(2)), (8, 1, 1, day(1), Decimal(2)), (7, 1, 1, day(2), None), (9, 2, 2, day(1), Decimal(9)), (9, 4, 1, day(1), Decimal(1))]
    ads = spark.createDataFrame(rows, "campaign_id long, item_id long, qtd_itens int, data date, valor_pedidos_diretos decimal(20,9)")
    got = demand.ad_credit_vs_sales(ads, lines).orderBy("item_id", "data").collect()
    assert [tuple(r) for r in got] == [
        (1, day(1), 2, Decimal(4), 3, True), (1, day(2), 1, Decimal(0), 6, False), (4, day(1), 1, Decimal(1), 0, True),
    ]


def test_a_month_is_restated_after_it_closed(spark):
    log = "order_sn string, raw_data string, extraction_date date, loaded_at timestamp"
    march, closed, april = dt.datetime(2026, 3, 10), dt.datetime(2026, 4, 1, 2, 59), dt.datetime(2026, 4, 1, 3)
    order = lambda sn, status, loaded: (sn, json.dumps({"order_status": status, "create_time": int(march.replace(tzinfo=dt.timezone.utc).timestamp())}), None, loaded)
    paid = lambda sn, amount, *items: json.dumps({"order_income": {"escrow_amount": amount, "items": [{"discounted_price": p, "discount_from_voucher_seller": 1} for p in items]}})
    orders = [order("a", "PAID", march), order("a", "CANCELLED", april), order("b", "PAID", closed), order("c", "PAID", april), order("d", None, march)]
    escrow = [("a", paid("a", 5, 7), None, march), ("b", paid("b", 8, 6, 6), None, closed), ("b", paid("b", 9, 11), None, april), ("c", paid("c", None), None, april)]
    got = history.month_close_restatement(spark.createDataFrame(orders, log), spark.createDataFrame(escrow, log)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 3, 1), 2, Decimal(16), Decimal(13), 2, Decimal(10), Decimal(9))]
