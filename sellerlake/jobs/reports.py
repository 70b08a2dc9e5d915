"""Report, check and monitor jobs over a data folder.

Each job takes ``(spark, folder)`` and returns a DataFrame. Parameters that a
person would pass by hand (a period, an "as of" instant) default to what the
data itself says: the whole period present, and the newest load time of the
log the report is about, so a job re-run on the same data gives the same
answer. The plans in ``sellerlake.plans`` take these parameters explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import EPOCH
from sellerlake.jobs import tables as T
from sellerlake.jobs.tables import _t
from sellerlake.plans import checks, demand, expenses, gold, monitor, reports, silver
from sellerlake.session import run_folder
from sellerlake.sources import api
from sellerlake.types import MONEY


def newest(df: DataFrame, column: str) -> dt.datetime | None:
    """The greatest instant of ``column``, in UTC whatever the zone of this process."""
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def order_as_of(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The newest order load: the instant the order reports are "as of"."""
    return newest(_t(spark, folder, "order_detail_raw"), "loaded_at")


def history_as_of(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The newest structure snapshot: the instant the monitor ran."""
    return newest(_t(spark, folder, "structure_history"), "aferido_em")


# ------------------------------------------------------------- order reports

def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and GMV of lines paid up to the newest load, by business month."""
    return reports.sales_summary(T.order_line_facts_unsorted(spark, folder), paid_until=order_as_of(spark, folder))


def weighted_take_rate(spark: SparkSession, folder: str) -> DataFrame:
    """GMV-weighted platform take rate per business month."""
    return reports.weighted_take_rate(T.order_line_facts_unsorted(spark, folder))


def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of orders not cancelled."""
    return reports.paid_orders(T.order_line_facts_unsorted(spark, folder))


def paid_orders_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of orders not cancelled and already paid."""
    return reports.paid_orders(T.order_line_facts_unsorted(spark, folder), strict=True)


def stuck_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Open order lines with whole hours since their load, as of the newest load."""
    return reports.stuck_orders(T.order_line_facts_unsorted(spark, folder), as_of=order_as_of(spark, folder))


def timezone_shift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often the UTC day and the business day of an order differ."""
    return reports.timezone_shift_audit(T.orders_silver(spark, folder))


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per business month (HyperLogLog++)."""
    return reports.approx_buyers_by_month(T.orders_silver(spark, folder))


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit and loss as of the newest order load."""
    return reports.monthly_pnl(
        T.order_line_facts_unsorted(spark, folder), T.shop_ads_daily_silver(spark, folder),
        T.operating_expenses(spark, folder), as_of=order_as_of(spark, folder),
    )


def shared_expense_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Shared monthly expenses spread over channels by revenue."""
    return reports.shared_expense_allocation(T.operating_expenses(spark, folder), T.order_line_facts_unsorted(spark, folder))


def item_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and month: sales beside the spend of its single-item campaigns."""
    return reports.item_profitability(T.order_line_facts_unsorted(spark, folder), T.ad_facts(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Loads of the order log: rows, loads, oldest and newest."""
    return reports.load_audit(_t(spark, folder, "order_detail_raw"))


# ---------------------------------------------------------------- ad reports

def ad_period_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Ad ratios recomputed from period totals per campaign, over the whole period."""
    return reports.ad_period_ratios(T.ad_facts(spark, folder))


def spend_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and active days per campaign, largest first."""
    return reports.spend_by_campaign(T.campaign_ads_daily_silver(spark, folder))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shop-level spend against the campaign sum over the whole period."""
    return reports.reconcile_totals(T.shop_ads_daily_silver(spark, folder), T.campaign_ads_daily_silver(spark, folder))


def monthly_controls(campaigns: DataFrame) -> DataFrame:
    """Control periods: each calendar month, expected to equal the campaign-level spend of that month."""
    per_month = campaigns.groupBy(F.trunc("data", "month").alias("start")).agg(F.sum("gasto").alias("expected"))
    return per_month.select(
        F.date_format("start", "yyyy-MM").alias("label"), "start", F.last_day("start").alias("end"),
        F.col("expected").cast(MONEY).alias("expected"),
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's shop-level spend against the month's campaign-level figure."""
    return reports.control_totals(
        T.shop_ads_daily_silver(spark, folder), monthly_controls(T.campaign_ads_daily_silver(spark, folder))
    )


def day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Expected, present, zero-spend and missing days of the shop series over its span."""
    return reports.day_coverage(T.shop_ads_daily_silver(spark, folder))


def campaign_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per campaign and how many campaigns advertise several."""
    return reports.campaign_item_counts(T.campaign_settings_silver(spark, folder))


def attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-days whose broad attribution equals the direct one."""
    return reports.attribution_audit(T.ad_facts(spark, folder))


def implied_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Direct GMV per attributed unit beside the item's real prices."""
    latest = silver.latest_orders(_t(spark, folder, "order_detail_raw"))
    items = silver.order_items_from_latest(latest, header=["order_status"])
    return reports.implied_unit_price(T.ad_facts(spark, folder), items)


def campaign_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing bracketed labels of ad names, and group campaigns."""
    return reports.campaign_labels(T.ad_facts(spark, folder))


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of every campaign-day payload with their JSON types."""
    return reports.json_field_profile(_t(spark, folder, "ads_campaign_daily_raw"))


def labelled_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Manual media expense beside shop-level ad spend."""
    sheet = _t(spark, folder, "expense_sheet")
    media = sheet.filter((F.col("categoria") == "midia_manual") & (F.col("canal") == "shopee")).select("valor")
    shop = T.shop_ads_daily_silver(spark, folder).select("gasto")
    return reports.labelled_totals({"expenses_media": media, "shop_ads": shop})


def set_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign ids with performance, with settings, or both."""
    return reports.set_overlap(
        T.campaign_ads_daily_silver(spark, folder).select("campaign_id"),
        T.campaign_settings_silver(spark, folder).select("campaign_id"),
        "campaign_id",
    )


def extended_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Listed campaign ids plus the hand-registered ones."""
    return reports.extend_campaign_ids(
        T.campaign_settings_silver(spark, folder).select("campaign_id"), _t(spark, folder, "extra_campaigns")
    )


def id_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign ids missing from the settings listing, with the listings that hold them."""
    return reports.id_provenance(
        {
            "settings": T.campaign_settings_silver(spark, folder).select("campaign_id"),
            "performance": T.campaign_ads_daily_silver(spark, folder).select("campaign_id"),
            "extras": _t(spark, folder, "extra_campaigns").select("campaign_id"),
            "responses": api.campaign_daily_records(_t(spark, folder, "api_responses")).select("campaign_id"),
        },
        baseline="settings",
    )


# ---------------------------------------------------------- keyword reports

def term_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Search volume per term and snapshot, once per term."""
    return reports.term_volume(T.keywords_silver(spark, folder))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-volume terms of the newest snapshot."""
    return reports.top_keywords(reports.term_volume(T.newest_keywords(spark, folder)))


def top_keywords_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The five most searched terms per item and snapshot."""
    return reports.top_keywords_per_item(T.keyword_trends(spark, folder))


def _dated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their order's status and creation time."""
    latest = silver.latest_orders(_t(spark, folder, "order_detail_raw"))
    return silver.order_items_from_latest(latest, header=["order_status", "create_time"])


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Items that buyers order together; the orders' items are read once and written."""
    return demand.items_bought_together(_written(demand.baskets(_dated_lines(spark, folder)), "items_bought_together"))


def search_demand_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Search volume of every term beside its items' sales in the same 30 days."""
    keywords = T.keywords_silver(spark, folder)
    return demand.search_demand_vs_sales(keywords, reports.term_volume(keywords), _dated_lines(spark, folder))


def ad_credit_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units claimed by ads beside units sold in the days after the click."""
    return demand.ad_credit_vs_sales(T.ad_facts(spark, folder), _dated_lines(spark, folder))


def keyword_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords missing from an item's next snapshot, lost or inconclusive."""
    return reports.keyword_dropouts(T.keywords_silver(spark, folder))


def keyword_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of term volume per snapshot."""
    return reports.keyword_volume_quantiles(reports.term_volume(T.keywords_silver(spark, folder)))


def keyword_snapshot_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Common item-term pairs of the two newest snapshots and whether their volume changed."""
    kw = T.keywords_silver(spark, folder)
    two = [r[0] for r in kw.select("data_snapshot").distinct().orderBy(F.col("data_snapshot").desc()).limit(2).collect()]
    if len(two) < 2:
        return kw.limit(0).select("item_id", "palavra", F.col("volume_busca").alias("volume_1"),
                                  F.col("volume_busca").alias("volume_2"), F.lit(False).alias("changed"))
    return reports.keyword_snapshot_compare(kw, two[1], two[0])


def item_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Items ever sold or advertised plus the active catalogue."""
    return reports.item_universe(
        T.order_items_silver(spark, folder), T.campaign_settings_silver(spark, folder), T.newest_keywords(spark, folder)
    )


def keyword_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """A row when the newest keyword snapshot is over ten business days old at the newest keyword load."""
    return checks.keyword_freshness(T.keywords_silver(spark, folder), as_of=newest(_t(spark, folder, "keyword_raw"), "loaded_at"))


# ------------------------------------------------------------------ expenses

def expense_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Expense sheet rows that block the export, with the reason."""
    return expenses.expense_validation(_t(spark, folder, "expense_sheet"))


def media_double_count(spark: SparkSession, folder: str) -> DataFrame:
    """A row when manual media spend on the marketplace channel is above zero."""
    return checks.media_double_count(_t(spark, folder, "expense_sheet"))


def field_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary entries of the campaign-day table's order-value fields."""
    return reports.field_lookup(
        _t(spark, folder, "field_dictionary"), "master_ads",
        ["valor_pedidos_diretos", "valor_pedidos_amplos", "gmv_direto", "pedidos_diretos"],
    )


# -------------------------------------------------------------------- checks

def not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the required columns of the four report tables."""
    return checks.report_not_null_checks(
        T.order_line_facts_unsorted(spark, folder), T.ad_facts(spark, folder),
        T.keyword_trends(spark, folder), T.operating_expenses(spark, folder),
    )


def unique_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated order, settlement and shop-day keys in silver."""
    return checks.unique_checks(
        T.orders_silver(spark, folder), T.settlements_silver(spark, folder), T.shop_ads_daily_silver(spark, folder)
    )


def accepted_value_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Coded values outside their accepted domains."""
    return checks.accepted_value_checks(
        T.order_line_facts_unsorted(spark, folder), T.operating_expenses(spark, folder), T.ad_facts(spark, folder)
    )


def grain_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated grain keys in the four report tables."""
    return checks.grain_checks({
        "order_line_facts": T.order_line_facts_unsorted(spark, folder),
        "ad_facts": T.ad_facts(spark, folder),
        "keyword_trends": T.keyword_trends(spark, folder),
        "operating_expenses": T.operating_expenses(spark, folder),
    })


def single_item_check(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns advertising more than one item."""
    return checks.single_item_check(T.campaign_settings_silver(spark, folder))


def daily_spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose shop-level spend and campaign sum differ by more than 1.00."""
    return checks.daily_spend_reconciliation(T.shop_ads_daily_silver(spark, folder), T.campaign_ads_daily_silver(spark, folder))


def undocumented_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report-table columns without a dictionary entry for that table."""
    history = _t(spark, folder, "structure_history")
    return monitor.undocumented_columns(monitor.newest_columns(history), _t(spark, folder, "field_dictionary"))


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the job and read back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_report(spark: SparkSession, folder: str, report_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every data test of the daily run with its violation count and status.

    ``report_tables`` (keyed ``order_line_facts``, ``ad_facts``,
    ``keyword_trends``, ``operating_expenses``) lets the checks read report
    tables already written instead of rebuilding them. Views that several
    checks read are built once and written.
    """
    shop, campaigns, settings, keywords = (
        _written(view(spark, folder), "check_report")
        for view in (T.shop_ads_daily_silver, T.campaign_ads_daily_silver, T.campaign_settings_silver, T.keywords_silver)
    )
    t = report_tables or {
        "order_line_facts": _written(T.order_line_facts_unsorted(spark, folder), "check_report"),
        "ad_facts": gold.ad_facts(campaigns, settings),
        "keyword_trends": gold.keyword_trends(keywords),
        "operating_expenses": T.operating_expenses(spark, folder),
    }
    lines = t["order_line_facts"]
    return checks.check_report(
        errors={
            "unique_checks": checks.unique_checks(T.orders_silver(spark, folder), T.settlements_silver(spark, folder), shop),
            "grain_checks": checks.grain_checks(t),
            "single_item_check": checks.single_item_check(settings),
            "daily_spend_reconciliation": checks.daily_spend_reconciliation(shop, campaigns),
            # The newest load is always among the newest versions.
            "keyword_freshness": checks.keyword_freshness(keywords, as_of=newest(keywords, "loaded_at")),
            "undocumented_columns": undocumented_columns(spark, folder),
            "media_double_count": media_double_count(spark, folder),
        },
        warnings={"accepted_value_checks": checks.accepted_value_checks(lines, t["operating_expenses"], t["ad_facts"])},
        graded={"gmv_missing": (checks.gmv_missing(lines, as_of=order_as_of(spark, folder)), 0, 3)},
        count_column={"accepted_value_checks": "rows"},
    )


# ------------------------------------------------------------------- monitor

def schema_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Column count and sorted column names per table at its newest snapshot."""
    return monitor.schema_signature(_t(spark, folder, "structure_history"))


def previous_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The second newest structure snapshot per table."""
    return monitor.previous_snapshot(_t(spark, folder, "structure_history"))


def structure_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose signature changed from the previous one."""
    return monitor.structure_changes(_t(spark, folder, "structure_history"))


def latest_table_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each table's newest snapshot with business days since the last write."""
    return monitor.latest_table_status(_t(spark, folder, "structure_history"), as_of=history_as_of(spark, folder))


def schema_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose newest signature lost columns."""
    return monitor.schema_regressions(_t(spark, folder, "structure_history"))


def stale_or_empty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables not rewritten for over 30 hours, or empty, at the newest snapshot."""
    return monitor.stale_or_empty_tables(_t(spark, folder, "structure_history"), as_of=history_as_of(spark, folder))


def silver_not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the columns that the silver views must always fill."""
    return checks.silver_not_null_checks({name: getattr(T, name)(spark, folder) for name in checks.SILVER_REQUIRED})


def missing_costs(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs sold without a cost in force."""
    return reports.missing_costs(T.order_line_facts_unsorted(spark, folder), _t(spark, folder, "product_costs"))


def unsettled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders sold whose payout has not arrived by the newest order load."""
    return reports.unsettled_orders(
        T.orders_silver(spark, folder), T.settlements_silver(spark, folder), as_of=order_as_of(spark, folder)
    )


def amortize_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Each service contract's total spread over the months of its term."""
    return reports.amortize(_t(spark, folder, "service_contracts"))


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, findings, tickets and minutes per agent in the 30 days up to the newest run."""
    log = _t(spark, folder, "agent_run_log")
    return reports.run_log_summary(
        log.select(
            F.col("agente").alias("agent"), F.col("executado_em").alias("started_at"),
            (F.col("veredito") == "achado").alias("had_finding"), F.col("cards_criados").alias("tickets_opened"),
            (F.col("duracao_seg") / 60).alias("minutes"),
        ),
        as_of=newest(log, "executado_em"),
    )


def table_health_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The health verdict from the snapshot history as it stands: the first failing class, or no row."""
    history = _t(spark, folder, "structure_history")
    return monitor.judge(history, _t(spark, folder, "field_dictionary"), as_of=newest(history, "aferido_em"))


# ------------------------------------------------------------- API responses

def api_error_split(spark: SparkSession, folder: str) -> DataFrame:
    """Failed API calls counted per endpoint and error code."""
    return api.api_error_split(_t(spark, folder, "api_responses"))


def ads_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-day bronze records from the stored campaign-performance responses."""
    return api.campaign_daily_records(_t(spark, folder, "api_responses"))


def keyword_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword records from the stored suggestion responses, snapshot dated by fetch week."""
    return api.keyword_records(_t(spark, folder, "api_responses"))
