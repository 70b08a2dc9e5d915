"""Reports on small rows built here, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from sellerlake.plans import checks, reports

MONEY = "decimal(18,2)"


def month(n: int, day: int = 1) -> dt.date:
    return dt.date(2026, n, day)


def noon(n: int) -> dt.datetime:
    return dt.datetime(2026, n, 15, 12)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_monthly_result_covers_months_without_data(spark):
    lines = spark.createDataFrame(
        [(noon(1), "COMPLETED", D(90), D(100), D(94), D(40)), (noon(1), "CANCELLED", D(9), D(9), D(9), D(9)), (noon(3), "SHIPPED", D(9), D(9), D(9), None)],
        f"pay_time timestamp, order_status string, receita_bruta {MONEY}, gmv_item {MONEY}, receita_liquida {MONEY}, cmv_total {MONEY}",
    )
    shop = spark.createDataFrame([(month(4, 2), D(5)), (month(4, 9), D(1)), (month(7), D(99)), (None, D(1))], f"data date, gasto {MONEY}")
    costs = spark.createDataFrame([(month(4), D(10))], f"competencia date, valor {MONEY}")
    assert rows(reports.monthly_pnl(lines, shop, costs, as_of=month(5, 10))) == [
        (month(1), D(44), D(0), None, None), (month(2), D(0), D(0), None, None), (month(3), None, D(0), None, None),
        (month(4), D(0), D(6), D(10), D(-16)), (month(5), D(0), D(0), None, None),
    ]
    assert rows(reports.monthly_pnl(lines.limit(0), shop.limit(0), costs.limit(0), as_of=month(5))) == []


def test_shared_expenses_follow_revenue(spark):
    lines = spark.createDataFrame(
        [(noon(1), "shopee", D(30)), (noon(1), "mercado_livre", D(10)), (None, "shopee", D(50))],
        f"pay_time timestamp, canal string, receita_bruta {MONEY}",
    )
    costs = spark.createDataFrame(
        [(month(1), "comum", D(8)), (month(1), "shopee", D(5)), (month(2), "comum", D(7))],
        f"competencia date, canal string, valor {MONEY}",
    )
    assert rows(reports.shared_expense_allocation(costs, lines)) == [
        (month(1), "mercado_livre", D(10), None, D(2)), (month(1), "shopee", D(30), D(5), D(6)), (month(2), "comum", None, D(7), D(7)),
    ]


def test_a_keyword_that_returns_later_still_dropped_out(spark):
    seen = [(1, "x", month(1)), (1, "y", month(1)), (1, "x", month(2)), (1, "y", month(3)), (2, "x", month(1)), (1, None, month(1)), (1, None, month(2))]
    got = reports.keyword_dropouts(spark.createDataFrame(seen, "item_id long, palavra string, data_snapshot date"), cap=2)
    assert rows(got) == [
        (1, "x", month(2), month(3), 1, "lost"), (1, "y", month(1), month(2), 2, "inconclusive"),
        (1, None, month(1), month(2), 2, "inconclusive"), (1, None, month(2), month(3), 1, "lost"),
    ]


def test_ids_outside_the_baseline_name_their_listings(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "campaign_id long")
    found = reports.id_provenance({"settings": ids(1, 2), "extras": ids(2, 3, None), "daily": ids(3, 3, 4)}, baseline="settings")
    assert rows(found) == [(3, ["daily", "extras"]), (4, ["daily"])]


def test_control_periods_include_both_ends(spark):
    shop = spark.createDataFrame([(month(1, d), D(1)) for d in range(1, 11)], f"data date, gasto {MONEY}")
    controls = spark.createDataFrame(
        [("a", month(1, 2), month(1, 4), D("3.01")), ("b", month(1, 9), month(1, 12), D(3)), ("c", month(2), month(3), D(0))],
        f"label string, start date, end date, expected {MONEY}",
    )
    got = {r["label"]: (r["actual"], r["gap"], r["matches"]) for r in reports.control_totals(shop, controls).collect()}
    assert got == {"a": (D(3), D("-0.01"), True), "b": (D(2), D(-1), False), "c": (D(0), D(0), True)}


def test_sorted_reports_keep_their_order(spark):
    first = lambda df: [r[0] for r in df.collect()]
    lines = spark.createDataFrame(
        [("b", noon(2)), ("c", noon(1)), ("a", noon(2)), ("d", None)], "order_sn string, loaded_at timestamp"
    ).selectExpr("*", "1 item_id", "1 model_id", "'SHIPPED' order_status", "loaded_at create_time")
    assert first(reports.stuck_orders(lines, as_of=noon(3))) == ["c", "a", "b", "d"]
    days = spark.createDataFrame(
        [(3, month(2), D(5)), (1, month(1), D(9)), (2, month(2), D(5)), (4, month(1), D(0))], f"campaign_id long, data date, gasto {MONEY}"
    ).selectExpr("*", "'ad' nome_anuncio", "'auto' tipo_anuncio")
    assert first(reports.spend_by_campaign(days)) == [1, 2, 3]
    shop = spark.createDataFrame([(month(3), D(4)), (month(2), D(1)), (month(1), D(9))], f"data date, gasto {MONEY}")
    assert first(checks.daily_spend_reconciliation(shop, days)) == [month(2), month(3)]
    settings = days.selectExpr("campaign_id", "nome_anuncio", "case campaign_id when 4 then 1 when 1 then 2 else 3 end qtd_itens")
    assert first(checks.single_item_check(settings)) == [2, 3, 1]
