"""Jobs that write: the daily build, the expense export and report-table statistics.

They write below the session's work folder (``spark.checkpoint.dir``; see
sellerlake.session.work_folder), each run into a new folder of its own, and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import instant
from sellerlake.jobs import reports as R
from sellerlake.jobs import tables as T
from sellerlake.jobs.tables import _t
from sellerlake.plans import checks, expenses, monitor
from sellerlake.plans.refresh import refresh_window as refresh_plan
from sellerlake.session import run_folder
from sellerlake.sources import catalog

REPORT_NAMESPACE = "report"

# Report tables of the daily build, under the names the dictionary and the monitor use.
REPORT_TABLES = {
    "master_orders": T.order_line_facts,
    "master_ads": T.ad_facts,
    "master_keywords": T.keyword_trends,
    "despesa_operacional": T.operating_expenses,
}


# The report tables in the roles the checks know them by.
REPORT_ROLES = {
    "order_line_facts": "master_orders",
    "ad_facts": "master_ads",
    "keyword_trends": "master_keywords",
    "operating_expenses": "despesa_operacional",
}


def refresh_window(spark: SparkSession, folder: str) -> DataFrame:
    """Order versions created in the 30 whole business days before the newest load's day."""
    bronze = _t(spark, folder, "order_detail_raw")
    newest = R.order_as_of(spark, folder)
    as_of = (newest - dt.timedelta(hours=3)).date() if newest else dt.date.today()
    return refresh_plan(bronze, as_of=as_of, days=30)


def expense_export(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the expense sheet, export it as one dated CSV and return the rows read back."""
    sheet = _t(spark, folder, "expense_sheet")
    path = f"{run_folder(spark, 'expense_export')}/despesas_{dt.date.today().isoformat()}"
    return expenses.export_expenses(sheet, path)


def write_report_tables(spark: SparkSession, folder: str, namespace: str = REPORT_NAMESPACE) -> dict[str, str]:
    """Replace the four report tables of ``namespace`` with a fresh build; returns their catalog names.

    Each table is replaced once it is written as a whole. A run that breaks off leaves the others as they were.
    """
    catalog.ensure_namespace(spark, namespace, location=run_folder(spark, f"warehouse/{namespace}"))
    return {name: catalog.materialize(build(spark, folder), namespace, name) for name, build in REPORT_TABLES.items()}


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four report tables, then give each one's row count and last write time."""
    write_report_tables(spark, folder)
    return catalog.table_stats(spark, REPORT_NAMESPACE)


def structure_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report tables and append their structure to a copy of the monitor's history; returns the new rows."""
    path = run_folder(spark, "structure_history")
    _t(spark, folder, "structure_history").write.parquet(path)
    write_report_tables(spark, folder)
    now = dt.datetime.now(dt.timezone.utc)
    catalog.structure_snapshot(spark, REPORT_NAMESPACE, now).write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("aferido_em") == instant(now))


def monitor_tables(snapshot: DataFrame, history_path: str, dictionary: DataFrame, verdict_path: str) -> None:
    """The monitor's daily run: append the day's structure snapshot, store the verdict, and raise if it names a fault.

    The snapshot (see ``sources.catalog.structure_snapshot``) is kept whatever the verdict says. ``verdict_path`` must
    be new.
    """
    spark = snapshot.sparkSession
    snapshot.write.mode("append").parquet(history_path)
    history = spark.read.parquet(history_path)
    monitor.judge(history, dictionary, as_of=R.newest(history, "aferido_em")).write.parquet(verdict_path)
    monitor.require_healthy(spark.read.parquet(verdict_path))


def daily_gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: publish the silver views, write the report tables, run every check.

    Returns the check report (one row per check with its status), with the
    number of column comments stored. Checks on the report tables read the
    tables as written, so the build is not computed twice.
    """
    for name in (
        "orders_silver", "order_items_silver", "customer_orders", "settlements_silver",
        "settlement_items_silver", "shop_ads_daily_silver", "campaign_ads_daily_silver",
        "campaign_settings_silver", "keywords_silver",
    ):
        catalog.publish_view(getattr(T, name)(spark, folder), name)
    written = write_report_tables(spark, folder)
    docs = catalog.persist_docs(spark, REPORT_NAMESPACE, _t(spark, folder, "field_dictionary"))
    by_role = {role: spark.table(written[name]) for role, name in REPORT_ROLES.items()}
    silver = R.silver_not_null_checks(spark, folder).select(
        F.concat_ws(".", F.lit("not_null"), "tabela", "campo").alias("check"), F.col("nulos").alias("violations"), "status"
    )
    required = checks.report_not_null_checks(*(by_role[role] for role in REPORT_ROLES)).select(
        F.concat_ws(".", F.lit("not_null"), "table_name", "column_name").alias("check"), F.col("nulls").alias("violations"),
        F.when(F.col("nulls") > 0, checks.ERROR).otherwise("pass").alias("status"),
    )
    report = R.check_report(spark, folder, report_tables=by_role).unionByName(silver).unionByName(required)
    return report.withColumn("documented_columns", F.lit(docs).cast("bigint"))
