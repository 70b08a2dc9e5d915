"""Audits, quantiles, lookups and required columns, on small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.jobs import tables
from sellerlake.plans import checks, reports

DAY = dt.date(2026, 6, 2)
NOON = dt.datetime(2026, 6, 2, 12)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_buyers_are_counted_by_business_month(spark):
    late = dt.datetime(2026, 7, 1, 2)  # still June in the business zone
    orders = [("a", NOON), ("a", NOON), ("b", late), (None, NOON), ("c", dt.datetime(2026, 7, 1, 3)), ("d", None)]
    got = reports.approx_buyers_by_month(spark.createDataFrame(orders, "buyer_username string, create_time timestamp"))
    assert rows(got, "month") == [(dt.date(2026, 6, 1), 2), (dt.date(2026, 7, 1), 1)]


def test_quartiles_of_term_volume(spark):
    terms = spark.createDataFrame([(f"t{i}", DAY, v) for i, v in enumerate([10, 20, 30, 40, None])], "palavra string, data_snapshot date, volume_busca long")
    assert rows(reports.keyword_volume_quantiles(terms)) == [(DAY, 10, 20, 30)]


def test_dictionary_entries_of_one_table(spark):
    entries = [("t", "a", "g", "x" * 90), ("t", "A", "g", "other case"), ("u", "a", "g", "other table"), ("t", "b", None, None)]
    found = reports.field_lookup(spark.createDataFrame(entries, "tabela string, campo string, grupo string, descricao string"), "t", ["a", "b"])
    assert rows(found, "campo") == [("t", "a", "g", "x" * 60), ("t", "b", None, None)]


def test_payload_fields_by_type(spark):
    payloads = ['{"a": 1, "b": "x", "c": null}', '{"a": 10, "b": "w", "d": [1]}', '{"a": 2.5, "d": {}, "e": true}']
    got = reports.json_field_profile(spark.createDataFrame([(p,) for p in payloads], "raw_data string"))
    assert [r[:3] for r in rows(got, "field", "json_type")] == [
        ("a", "number_decimal", 1), ("a", "number_integer", 2), ("b", "string", 2), ("c", "null", 1), ("d", "array", 1), ("d", "object", 1),
        ("e", "boolean", 1),
    ]


def test_paid_lines(spark):
    lines = [(sn, 1, 2, status, paid, Decimal(1)) for sn, status, paid in [("a", "PAID", NOON), ("b", "CANCELLED", NOON), ("c", None, NOON), ("d", "UNPAID", None)]]
    table = spark.createDataFrame(lines, "order_sn string, item_id long, model_id long, order_status string, pay_time timestamp, gmv_item decimal(18,2)")
    assert [r[0] for r in rows(reports.paid_orders(table), "order_sn")] == ["a", "d"]
    assert [r[0] for r in rows(reports.paid_orders(table, strict=True), "order_sn")] == ["a"]


def test_the_first_of_an_extraction_stays(spark, tmp_path):
    log = [("a", "1", DAY, NOON), ("a", "2", DAY, NOON), ("b", "3", DAY, NOON), ("a", "4", None, NOON), ("a", "5", DAY, None)]
    schema = "order_sn string, raw_data string, extraction_date date, loaded_at timestamp"
    spark.createDataFrame(log, schema).coalesce(1).write.parquet(str(tmp_path / "order_detail_raw.parquet"))
    assert sorted(r["raw_data"] for r in tables.first_per_extraction(spark, str(tmp_path)).collect()) == ["1", "3", "4", "5"]


def test_required_columns_of_the_report_tables(spark):
    def table(columns, *values):
        return spark.createDataFrame([tuple(v) for v in values], ", ".join(f"{c} string" for c in columns.split()))

    lines = table("canal order_sn item_id item_sku cmv_unitario margem_item loaded_at create_time", [None, "1", "1", None, None, None, "x", "2026-05-31"], ["c", None, "1", None, None, "5", "x", "2026-06-01"])
    lines = lines.withColumn("create_time", F.col("create_time").cast("timestamp"))
    ads = table("canal campaign_id data gasto", ["c", "1", "d", None])
    trends = table("canal item_id palavra data_snapshot volume_busca", ["c"] * 5)
    expenses = table("competencia canal categoria descricao valor", ["c", "c", None, None, "1"])
    got = {(r[0], r[1]): r[3] for r in rows(checks.report_not_null_checks(lines, ads, trends, expenses)) if r[3]}
    assert got == {
        ("order_line_facts", "canal"): 1, ("order_line_facts", "order_sn"): 1, ("order_line_facts", "item_sku"): 2,
        ("order_line_facts", "cmv_unitario"): 1,  # costs are required from June on
        ("ad_facts", "gasto"): 1, ("operating_expenses", "categoria"): 1, ("operating_expenses", "descricao"): 1,
    }
