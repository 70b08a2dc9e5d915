"""Data-quality checks over the silver views and report tables.

Every check returns its violating rows as a DataFrame, so a violation can be
inspected, stored or counted; ``check_report`` turns violation counts into
pass, warn or error. Checks over one table are folded into a single
aggregation (one scan, map-side partial counts) and reshaped with ``stack``,
never run as one Spark job per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import BUSINESS_ZONE, instant, local_date
from sellerlake.types import MONEY

# Accepted domains of the report tables' coded columns (exact text).
ORDER_STATUSES = [
    "UNPAID", "READY_TO_SHIP", "PROCESSED", "SHIPPED", "TO_CONFIRM_RECEIVE", "TO_RETURN", "CANCELLED", "COMPLETED",
]
CHANNELS = ["shopee", "mercado_livre", "comum"]
EXPENSE_CATEGORIES = ["assinaturas", "agencia_marketing", "consultoria", "pro_labore"]
AD_TYPES = ["manual", "auto", "gms"]
CAMPAIGN_STATUSES = ["ongoing", "closed", "paused"]

# Costs are only required from the date the cost history starts being complete.
COST_REQUIRED_FROM = dt.date(2026, 6, 1)


def _text(c: Column) -> Column:
    """A value as text for reporting: dates ISO, numbers plain."""
    return c.cast("string")


# ------------------------------------------------------------------- not null

def null_counts(df: DataFrame, table_name: str, checks: Sequence[tuple[str, Column | None]]) -> DataFrame:
    """NULL counts of several columns of one table in one pass.

    ``checks`` is a list of ``(column, scope)``; a scope limits the rows the
    column is required on (None: every row). Returns ``table_name,
    column_name, scoped, nulls`` with one row per check, zero counts included.
    """
    aggs = [
        F.count_if(F.col(c).isNull() & (scope if scope is not None else F.lit(True))).alias(f"__n{i}")
        for i, (c, scope) in enumerate(checks)
    ]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', {str(scope is not None).lower()}, __n{i}" for i, (c, scope) in enumerate(checks))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) as (column_name, scoped, nulls)"),
    )


def report_not_null_checks(
    lines: DataFrame, ads: DataFrame, trends: DataFrame, expenses: DataFrame,
    cost_from: dt.date = COST_REQUIRED_FROM,
) -> DataFrame:
    """NULLs in the required columns of the four report tables.

    Cost and margin are required only on orders created from ``cost_from``.
    Missing GMV has its own graded check (``gmv_missing``).
    """
    since = F.col("create_time") >= instant(cost_from)
    parts = [
        null_counts(lines, "order_line_facts", [
            ("canal", None), ("order_sn", None), ("item_id", None), ("item_sku", None),
            ("cmv_unitario", since), ("margem_item", since), ("loaded_at", None),
        ]),
        null_counts(ads, "ad_facts", [("canal", None), ("campaign_id", None), ("data", None), ("gasto", None)]),
        null_counts(trends, "keyword_trends", [
            ("canal", None), ("item_id", None), ("palavra", None), ("data_snapshot", None), ("volume_busca", None),
        ]),
        null_counts(expenses, "operating_expenses", [
            ("competencia", None), ("canal", None), ("categoria", None), ("descricao", None), ("valor", None),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gmv_missing(lines: DataFrame, as_of=None, grace_days: int = 30) -> DataFrame:
    """Order lines still without GMV although older than the re-read window.

    A recent order without a settlement is normal; one older than the window
    will not be re-read again, so its GMV is lost. Cancelled and unpaid orders
    never settle and are excluded.
    """
    at = instant(as_of)
    return lines.filter(
        F.col("gmv_item").isNull()
        & ~F.col("order_status").isin("CANCELLED", "UNPAID")
        & (F.col("create_time") < at - F.make_interval(days=F.lit(grace_days)))
    )


# ---------------------------------------------------------------------- unique

def repeated_values(df: DataFrame, column: str, check: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once: ``check, value, occurrences``."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1).select(
        F.lit(check).alias("check"), _text(F.col(column)).alias("value"), "occurrences"
    )


def unique_checks(orders_df: DataFrame, settlements_df: DataFrame, shop: DataFrame) -> DataFrame:
    """Repeated keys of the order, settlement and shop-day silver views."""
    return (
        repeated_values(orders_df, "order_sn", "orders.order_sn")
        .unionByName(repeated_values(settlements_df, "order_sn", "settlements.order_sn"))
        .unionByName(repeated_values(shop, "data", "shop_ads.data"))
    )


# ------------------------------------------------------------- accepted values

def values_outside(df: DataFrame, column: str, accepted: Sequence[str], check: str) -> DataFrame:
    """Values of ``column`` outside ``accepted`` (NULL passes): ``check, value, rows``."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return bad.groupBy(_text(F.col(column)).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(check).alias("check"), "value", "rows"
    )


def accepted_value_checks(lines: DataFrame, expenses: DataFrame, ads: DataFrame) -> DataFrame:
    """Coded columns of the report tables holding values outside their domains."""
    return (
        values_outside(lines, "order_status", ORDER_STATUSES, "order_line_facts.order_status")
        .unionByName(values_outside(expenses, "canal", CHANNELS, "operating_expenses.canal"))
        .unionByName(values_outside(expenses, "categoria", EXPENSE_CATEGORIES, "operating_expenses.categoria"))
        .unionByName(values_outside(ads, "tipo_anuncio", AD_TYPES, "ad_facts.tipo_anuncio"))
        .unionByName(values_outside(ads, "status_campanha", CAMPAIGN_STATUSES, "ad_facts.status_campanha"))
    )


# ----------------------------------------------------------------------- grain

def repeated_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Composite keys occurring more than once, NULL parts grouping together.

    ``key_text`` joins the parts with ``|``, writing NULL as ``null``.
    """
    parts = [F.coalesce(_text(F.col(k)), F.lit("null")) for k in keys]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.concat_ws("|", *parts).alias("key_text"), "rows"
    )


REPORT_GRAINS: dict[str, list[str]] = {
    "order_line_facts": ["order_sn", "item_id", "model_id"],
    "ad_facts": ["campaign_id", "data"],
    "keyword_trends": ["item_id", "palavra", "data_snapshot"],
    "operating_expenses": ["competencia", "canal", "categoria", "descricao"],
}


def grain_checks(tables: Mapping[str, DataFrame], grains: Mapping[str, Sequence[str]] = REPORT_GRAINS) -> DataFrame:
    """Repeated grain keys in each report table."""
    out = None
    for name, df in tables.items():
        part = repeated_keys(df, grains[name], name)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ campaigns

def single_item_check(settings: DataFrame) -> DataFrame:
    """Campaigns whose current settings advertise more than one item, most items first."""
    return settings.filter(F.col("qtd_itens") > 1).select("campaign_id", "nome_anuncio", "qtd_itens").orderBy(
        F.col("qtd_itens").desc(), F.col("campaign_id").asc()
    )


def daily_spend_reconciliation(shop: DataFrame, campaigns: DataFrame, tolerance: Decimal = Decimal("1.00")) -> DataFrame:
    """Days whose shop-level spend and campaign sum differ by more than ``tolerance``.

    Days only on the campaign side are not reported; a shop day without
    campaign rows counts the campaigns as 0.
    """
    per_day = campaigns.groupBy("data").agg(F.sum("gasto").alias("campaigns"))
    days = shop.select("data", F.coalesce(F.col("gasto"), F.lit(0)).alias("shop"))
    joined = days.join(per_day, "data", "left").select(
        "data", "shop", F.coalesce(F.col("campaigns"), F.lit(0)).alias("campaigns")
    )
    gap = F.col("shop") - F.col("campaigns")
    return joined.filter(F.abs(gap) > F.lit(tolerance)).select(
        "data", F.col("shop").cast(MONEY).alias("shop"), F.col("campaigns").cast(MONEY).alias("campaigns"),
        gap.cast(MONEY).alias("gap"),
    ).orderBy("data")


# ------------------------------------------------------------------- keywords

def keyword_freshness(keywords_df: DataFrame, as_of=None, max_days: int = 10, zone: str = BUSINESS_ZONE) -> DataFrame:
    """One row when the newest keyword snapshot is more than ``max_days`` business days old."""
    newest = keywords_df.agg(F.max("data_snapshot").alias("newest"))
    days_old = F.datediff(local_date(instant(as_of), zone), F.col("newest"))
    return newest.filter(F.col("newest").isNotNull()).select("newest", days_old.cast("int").alias("days_old")).filter(
        F.col("days_old") > max_days
    )


# ------------------------------------------------------------------- expenses

def media_double_count(sheet: DataFrame, channel: str = "shopee", category: str = "midia_manual") -> DataFrame:
    """One row when manual media spend on the marketplace channel sums above zero.

    Marketplace ad spend is already counted from the ad feeds; booking it again
    as an operating expense would count it twice.
    """
    media = sheet.filter((F.col("categoria") == category) & (F.col("canal") == channel))
    total = media.agg(F.sum("valor").alias("total"))
    return total.filter(F.col("total") > 0).select(
        F.lit("expenses_media").alias("source"), F.round(F.col("total"), 2).cast(MONEY).alias("total")
    )


# --------------------------------------------------------------------- report

ERROR = "error"
WARN = "warn"


def check_report(
    errors: Mapping[str, DataFrame],
    warnings: Mapping[str, DataFrame] | None = None,
    graded: Mapping[str, tuple[DataFrame, int, int]] | None = None,
    count_column: Mapping[str, str] | None = None,
) -> DataFrame:
    """Turn each check's violations into ``check, violations, status``.

    ``errors`` fail on any violation, ``warnings`` only warn, and ``graded``
    maps a check to ``(rows, warn_above, error_above)``. A violation is a row,
    unless ``count_column`` names a column of the check whose sum is the count
    (for checks that report one row per distinct value).
    """
    count_column = count_column or {}
    parts = []

    def count(name: str, df: DataFrame) -> DataFrame:
        c = count_column.get(name)
        v = F.coalesce(F.sum(c), F.lit(0)) if c else F.count(F.lit(1))
        return df.agg(v.cast("bigint").alias("violations")).select(F.lit(name).alias("check"), "violations")

    for name, df in errors.items():
        parts.append(count(name, df).withColumn("status", F.when(F.col("violations") > 0, ERROR).otherwise("pass")))
    for name, df in (warnings or {}).items():
        parts.append(count(name, df).withColumn("status", F.when(F.col("violations") > 0, WARN).otherwise("pass")))
    for name, (df, warn_above, error_above) in (graded or {}).items():
        v = F.col("violations")
        parts.append(count(name, df).withColumn(
            "status", F.when(v > error_above, ERROR).when(v > warn_above, WARN).otherwise("pass")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Columns that the silver views must always fill.
SILVER_REQUIRED = {
    "orders_silver": ["order_sn"],
    "order_items_silver": ["order_sn", "loaded_at", "item_sku", "quantity_purchased"],
    "shop_ads_daily_silver": ["data", "gasto"],
    "campaign_ads_daily_silver": ["campaign_id", "data", "gasto"],
    "campaign_settings_silver": ["campaign_id"],
    "keywords_silver": ["item_id", "palavra", "data_snapshot", "volume_busca"],
}


def silver_not_null_checks(views: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every required column; each view is read once."""
    out = None
    for name, columns in SILVER_REQUIRED.items():
        counts = views[name].agg(F.count("*").alias("linhas"), *(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        rows = counts.unpivot("linhas", columns, "campo", "nulos").select(
            F.lit(name).alias("tabela"), "campo", "linhas", "nulos",
            F.when(F.col("nulos") > 0, "error").otherwise("pass").alias("status"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
