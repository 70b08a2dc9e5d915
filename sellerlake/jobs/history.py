"""Jobs over every version in the logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.jobs import tables as T
from sellerlake.jobs.tables import _t
from sellerlake.plans import history, refresh, silver


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status an order had, with the loads between which it was reported."""
    return history.order_status_history(_t(spark, folder, "order_detail_raw"))


def orders_by_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in each status at the end of every business day."""
    return history.orders_by_status_daily(_t(spark, folder, "order_detail_raw"))


def superseded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders shown in an outdated state because an old file was loaded again."""
    return history.superseded_orders(_t(spark, folder, "order_detail_raw"))


def campaign_days_with_past_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-days with the settings known at the end of each day."""
    return history.campaign_days_with_past_settings(
        T.campaign_ads_daily_silver(spark, folder), _t(spark, folder, "ads_campaign_setting_raw")
    )


def attribution_settling(spark: SparkSession, folder: str) -> DataFrame:
    """Days until a campaign-day's broad GMV stops changing."""
    return history.attribution_settling(_t(spark, folder, "ads_campaign_daily_raw"))


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers who return, by the month they were won."""
    return history.buyer_cohorts(T.orders_silver(spark, folder))


def slice_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Days missing from the shop's and each campaign's ad series, in windows of at most 30 days to fetch again."""
    shop, campaigns = T.shop_ads_daily_silver(spark, folder), T.campaign_ads_daily_silver(spark, folder)
    periods = silver.campaign_periods(_t(spark, folder, "ads_campaign_setting_raw"), newest=campaigns.agg(F.max("data")).scalar())
    return refresh.missing_day_slices(shop, campaigns, periods, max_days=30)


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's figures have moved since it closed."""
    return history.month_close_restatement(_t(spark, folder, "order_detail_raw"), _t(spark, folder, "escrow_raw"))
