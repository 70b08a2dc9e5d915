"""Silver views and the four report tables, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.dedup import first_per_key
from sellerlake.plans import gold, silver
from sellerlake.session import configure
from sellerlake.sources.tables import table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return table(spark, folder, name)


# ------------------------------------------------------------------ silver

def orders_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Latest header per order."""
    return silver.orders(_t(spark, folder, "order_detail_raw"))


def order_items_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each order's latest version."""
    return silver.order_items(_t(spark, folder, "order_detail_raw"))


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's orders numbered by creation time, new versus returning."""
    return silver.customer_orders(orders_silver(spark, folder))


def settlements_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Latest order-level settlement per order."""
    return silver.settlements(_t(spark, folder, "escrow_raw"))


def settlement_items_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each order's latest settlement."""
    return silver.settlement_items(_t(spark, folder, "escrow_raw"))


def shop_ads_daily_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Latest shop-level ad reading per day."""
    return silver.shop_ads_daily(_t(spark, folder, "ads_shop_daily_raw"))


def campaign_ads_daily_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading per campaign and day."""
    return silver.campaign_ads_daily(_t(spark, folder, "ads_campaign_daily_raw"))


def campaign_settings_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Latest settings per campaign."""
    return silver.campaign_settings(_t(spark, folder, "ads_campaign_setting_raw"))


def keywords_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keyword suggestions, latest per item, keyword and snapshot."""
    return silver.keywords(_t(spark, folder, "keyword_raw"))


def newest_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """``keywords_silver`` of the newest snapshot only."""
    return silver.newest_keywords(_t(spark, folder, "keyword_raw"))


def first_per_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """First occurrence of each order within one extraction (load), in table order.

    A listing can return the same order twice in one run; the later copy is
    dropped. Table order is the file, then the row's position in it, both read
    from the Parquet scan's hidden metadata, so no global sort is needed.
    """
    raw = _t(spark, folder, "order_detail_raw")
    with_pos = raw.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    kept = first_per_key(
        with_pos, ["order_sn", "extraction_date", "loaded_at"], [F.col("__file"), F.col("__row")]
    )
    return kept.select("order_sn", "raw_data", "extraction_date", "loaded_at")


# ------------------------------------------------------------ report tables

def order_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with cost at the time, margin, GMV, allocated payout and take rate."""
    return gold.order_line_facts(
        _t(spark, folder, "order_detail_raw"),
        _t(spark, folder, "escrow_raw"),
        _t(spark, folder, "product_costs"),
    )


def order_line_facts_unsorted(spark: SparkSession, folder: str) -> DataFrame:
    """``order_line_facts`` without the display sort and ``customer_type``, as input to further aggregation."""
    return gold.order_line_facts(
        _t(spark, folder, "order_detail_raw"),
        _t(spark, folder, "escrow_raw"),
        _t(spark, folder, "product_costs"),
        sort=False,
        customers=False,
    )


def ad_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-days with the campaign's current settings."""
    return gold.ad_facts(campaign_ads_daily_silver(spark, folder), campaign_settings_silver(spark, folder))


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword snapshots with previous volume, change and rank within the item."""
    return gold.keyword_trends(keywords_silver(spark, folder))


def operating_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Clean monthly operating expenses."""
    return gold.operating_expenses(_t(spark, folder, "expense_sheet"))
