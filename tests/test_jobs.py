"""Exports, instants and the table monitor's run, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sellerlake.jobs import reports as report_jobs
from sellerlake.jobs import runs
from sellerlake.plans import expenses, monitor, reports
from sellerlake.session import run_folder
from sellerlake.sources import catalog


def test_a_valid_expense_sheet_comes_back_unchanged(spark, tmp_path):
    day = dt.date(2026, 1, 1)
    rows = [
        (day, "shopee", "consultoria", 'the "pro", plan', Decimal("1.50"), "   "),
        (day, "comum", None, "  lead", None, ""),
        (None, None, None, None, None, None),
    ]
    sheet = spark.createDataFrame(rows, expenses.EXPENSE_SCHEMA)
    got = expenses.export_expenses(sheet, str(tmp_path / "good"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows[:2], key=str)
    bad = spark.createDataFrame([(dt.date(2026, 1, 2), *rows[0][1:])], expenses.EXPENSE_SCHEMA)
    with pytest.raises(expenses.RejectedRows):
        expenses.export_expenses(bad, str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()


def test_default_instants_do_not_depend_on_the_zone_of_the_process(spark, small):
    found = []
    for zone in ("Asia/Singapore", "UTC"):
        os.environ["TZ"] = zone
        time.tzset()
        at = report_jobs.order_as_of(spark, small)
        found.append((at, report_jobs.stuck_orders(spark, small).agg({"hours_since_load": "min"}).first()[0]))
    assert found[0] == found[1]


def test_the_monitor_raises_on_a_verdict_only(spark):
    verdict = spark.createDataFrame([("stale", "a, b")], "class string, tables string")
    with pytest.raises(monitor.UnhealthyTables, match="stale: a, b"):
        monitor.require_healthy(verdict)
    monitor.require_healthy(verdict.limit(0))


def test_unsettled_orders_tells_missing_from_empty_payouts(spark):
    at = dt.datetime(2026, 3, 1)
    old, new = at - dt.timedelta(days=31), at - dt.timedelta(hours=47)
    orders = spark.createDataFrame(
        [("a", "SHIPPED", old, 1), ("b", "SHIPPED", new, 1), ("c", "CANCELLED", old, 1), ("d", "SHIPPED", None, 1), ("e", None, old, 1), ("f", "SHIPPED", old, 1)],
        "order_sn string, order_status string, create_time timestamp, total_amount int",
    )
    paid = spark.createDataFrame([("b", None), ("f", 0)], "order_sn string, escrow_amount int")
    got = {r["order_sn"]: (r["motivo"], r["dias"], r["atrasado"]) for r in reports.unsettled_orders(orders, paid, at).collect()}
    assert got == {"a": ("sem_repasse", 31, True), "b": ("sem_valor", 1, False), "d": ("sem_repasse", None, None)}


def test_a_table_that_breaks_off_keeps_its_old_rows_and_comments(spark):
    namespace = "replacement_test"
    catalog.ensure_namespace(spark, namespace, location=run_folder(spark, "warehouse/test"))
    name = catalog.materialize(spark.range(5).withColumn("a b", F.lit("x")), namespace, "t")
    dictionary = spark.createDataFrame([("t", "a b", "it's \\ here"), ("t", "gone", "?"), ("u", "id", "?")], "tabela string, campo string, descricao string")
    assert catalog.persist_docs(spark, namespace, dictionary) == 1
    reader = spark.table(name)
    with pytest.raises(PySparkException):
        catalog.materialize(spark.range(100).withColumn("c", F.assert_true(F.col("id") < 50)), namespace, "t")
    assert spark.table(name).count() == 5
    written = dt.datetime(2026, 1, 2, 3, tzinfo=dt.timezone.utc)
    catalog.materialize(spark.range(0).select(F.lit("y").alias("a b"), "id", F.lit(1).alias("new")), namespace, "t", written)
    assert spark.table(name).columns == ["a b", "id", "new"] and reader.count() == 5
    assert [tuple(r) for r in catalog.catalog_columns(spark, namespace).collect()] == [("t", "a b", "it's \\ here"), ("t", "id", None), ("t", "new", None)]
    assert [tuple(r) for r in catalog.table_stats(spark, namespace).collect()] == [("t", 0, written.replace(tzinfo=None))]
    snapshot = catalog.structure_snapshot(spark, namespace, written).first()
    assert tuple(snapshot) == (written.replace(tzinfo=None), "t", 3, "a b,id,new", 0, written.replace(tzinfo=None))


def test_the_monitor_keeps_the_snapshot_and_the_verdict_before_it_raises(spark, tmp_path):
    history, at = str(tmp_path / "history"), dt.datetime(2026, 3, 2)
    schema = "aferido_em timestamp, tabela string, colunas long, assinatura string, linhas long, ultima_escrita timestamp"
    spark.createDataFrame([(at - dt.timedelta(1), "t", 2, "a,b", 5, at - dt.timedelta(1))], schema).write.parquet(history)
    dictionary = spark.createDataFrame([("t", "a"), ("t", "b")], "tabela string, campo string")
    runs.monitor_tables(spark.createDataFrame([(at, "t", 2, "a,b", 5, at)], schema), history, dictionary, str(tmp_path / "good"))
    assert spark.read.parquet(str(tmp_path / "good")).count() == 0
    with pytest.raises(monitor.UnhealthyTables, match="regression: t"):
        later = at + dt.timedelta(1)
        runs.monitor_tables(spark.createDataFrame([(later, "t", 1, "a", 5, later)], schema), history, dictionary, str(tmp_path / "bad"))
    assert spark.read.parquet(history).count() == 3 and spark.read.parquet(str(tmp_path / "bad")).first()["class"] == "regression"
