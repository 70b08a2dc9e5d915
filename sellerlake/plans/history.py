"""What the logs know beyond the newest version: past statuses, past settings, late changes and returning buyers.

The silver views keep the newest version of everything. These plans read every version that was ever loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import BUSINESS_ZONE, local_date, local_month
from sellerlake.functions.json import json_array, json_text, json_value, parsed
from sellerlake.operators.asof import asof_join
from sellerlake.operators.dedup import latest_per_key, newest_version_first
from sellerlake.operators.runs import value_runs
from sellerlake.plans import silver


def oldest_version_first() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("loaded_at", "extraction_date", "raw_data")]


def _status(payload: str = "raw_data") -> Column:
    return json_text(parsed(payload), "$.order_status").alias("order_status")


def order_status_history(order_bronze: DataFrame) -> DataFrame:
    """Each order's statuses in turn, with the load that first and the one that no longer reported them.

    A status that comes back is a new row. The last one is open: its ``valid_to`` is NULL.
    """
    readings = order_bronze.select("order_sn", _status(), "loaded_at", "extraction_date", "raw_data")
    runs = value_runs(readings, ["order_sn"], oldest_version_first(), F.to_date("loaded_at"), "order_status", keep=["loaded_at"])
    until = F.lead("loaded_at").over(Window.partitionBy("order_sn").orderBy("seq"))
    return runs.select("order_sn", "seq", "order_status", F.col("loaded_at").alias("valid_from"), until.alias("valid_to"))


def orders_by_status_daily(order_bronze: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of every business day from the first load to the last.

    Orders enter and leave statuses on few days. Those changes are counted and summed up, so there is never a row for
    an order and a day on which nothing happened.
    """
    loaded = order_bronze.filter("loaded_at is not null").withColumn("dia", local_date(F.col("loaded_at")))
    evening = latest_per_key(loaded, ["order_sn", "dia"]).select("order_sn", "dia", _status())
    by_day = Window.partitionBy("order_sn").orderBy("dia")
    turned = evening.withColumns(
        {"before": F.lag("order_status").over(by_day), "first": F.row_number().over(by_day) == 1}
    ).filter(F.col("first") | ~F.col("before").eqNullSafe(F.col("order_status")))
    change = F.explode(F.array(
        F.struct(F.col("order_status"), F.lit(1).alias("n")),
        F.struct(F.col("before").alias("order_status"), F.when(F.col("first"), 0).otherwise(-1).alias("n")),
    ))
    net = turned.select("dia", change.alias("c")).groupBy("dia", F.col("c.order_status").alias("order_status")).agg(F.sum("c.n").alias("n"))
    along = Window.partitionBy("order_status").orderBy("dia")
    last_day = loaded.agg(F.max("dia")).scalar()
    levels = net.select(
        "dia", "order_status", F.sum("n").over(along).alias("pedidos"),
        F.coalesce(F.date_sub(F.lead("dia").over(along), 1), last_day).alias("until"),
    ).filter("pedidos > 0")
    return levels.select(F.explode(F.sequence("dia", "until")).alias("dia"), "order_status", "pedidos")


def campaign_days_with_past_settings(campaign_days: DataFrame, setting_bronze: DataFrame) -> DataFrame:
    """Each campaign-day's spend with the campaign's status, budget and ROAS target as known at the end of that day.

    Only the last settings loaded on each business day can be in force at a day's end, so a campaign never has more of
    them than days. What they leave out is NULL and isn't looked up in older ones.
    """
    read = setting_bronze.filter("loaded_at is not null").select(
        json_value(parsed("raw_data"), "$.campaign_id", "bigint").alias("campaign_id"),
        local_date(F.col("loaded_at"), BUSINESS_ZONE).alias("dia"), "raw_data", "extraction_date", "loaded_at",
    )
    v = parsed("raw_data")
    settings = latest_per_key(read, ["campaign_id", "dia"]).select(
        "campaign_id", "dia",
        json_value(v, "$.common_info.campaign_status", "string").alias("status"),
        json_value(v, "$.common_info.campaign_budget", "money").alias("orcamento"),
        json_value(v, "$.auto_bidding_info.roas_target", "rate").alias("meta_roas"),
        F.col("loaded_at").alias("lido_em"),
    )
    return asof_join(
        campaign_days.select("campaign_id", "data", "gasto"), settings, F.col("campaign_id"), F.col("data"),
        key="campaign_id", effective_from="dia", tiebreak=[F.col("lido_em").desc()], select=["status", "orcamento", "meta_roas", "lido_em"],
    )


def attribution_settling(campaign_bronze: DataFrame) -> DataFrame:
    """After how many days the broad GMV of campaign-days took its final value, and how much of it settled then.

    ``acumulado`` counts the campaign-days settled after that many days or fewer. A value left and reached again
    counts from the return.
    """
    v = parsed("raw_data")
    readings = campaign_bronze.filter("loaded_at is not null").select(
        json_value(v, "$.campaign_id", "bigint").alias("campaign_id"), json_value(v, "$.date_iso", "date").alias("data"),
        json_value(v, "$.broad_gmv", "money").alias("gmv"), "loaded_at", "extraction_date", "raw_data",
    )
    runs = value_runs(readings, ["campaign_id", "data"], oldest_version_first(), F.to_date("loaded_at"), "gmv", keep=["loaded_at"])
    settled = runs.groupBy("campaign_id", "data").agg(F.max(F.struct("seq", "loaded_at", "gmv")).alias("last"))
    per_delay = settled.groupBy(F.date_diff(F.to_date("last.loaded_at"), "data").alias("dias")).agg(
        F.count("*").alias("campanha_dias"), F.sum(F.coalesce("last.gmv", F.lit(0))).cast("decimal(28,2)").alias("gmv_amplo")
    )
    return per_delay.withColumn("acumulado", F.sum("campanha_dias").over(Window.orderBy("dias")))  # a row per delay


def buyer_cohorts(orders: DataFrame) -> DataFrame:
    """How many of the buyers won in a month (``coorte``) ordered again ``meses`` months later.

    Cancelled orders count. Each buyer is reduced to the months with an order, which tell the cohort as well.
    """
    known = orders.filter("buyer_username is not null and create_time is not null")
    months = known.groupBy("buyer_username").agg(F.collect_set(local_month(F.col("create_time"))).alias("months"))
    active = months.select(F.array_min("months").alias("coorte"), F.explode("months").alias("month"))
    later = F.months_between("month", "coorte").cast("int")
    counts = active.groupBy("coorte", later.alias("meses")).agg(F.count("*").alias("compradores"))
    return counts.withColumn("tamanho", F.max("compradores").over(Window.partitionBy("coorte")))


def superseded_orders(order_bronze: DataFrame) -> DataFrame:
    """Orders whose newest load shows an older state than one loaded before, with both states.

    That happens when an old file is loaded again. Versions without ``update_time`` are not compared.
    """
    changed = lambda payload: json_value(parsed(payload), "$.update_time", "epoch")
    shown = latest_per_key(order_bronze, ["order_sn"]).select("order_sn", _status(), changed("raw_data").alias("atualizado_em"))
    dated = order_bronze.withColumn("changed", changed("raw_data")).filter("changed is not null")
    best = latest_per_key(dated, ["order_sn"], [F.col("changed").desc(), *newest_version_first()]).select(
        F.col("order_sn").alias("__sn"), _status().alias("status_novo"), F.col("changed").alias("atualizado_em_novo"), F.col("loaded_at").alias("lido_em")
    )
    return shown.join(best, (F.col("order_sn") == F.col("__sn")) & (F.col("atualizado_em_novo") > F.col("atualizado_em"))).select(
        "order_sn", "order_status", "atualizado_em", "status_novo", "atualizado_em_novo", "lido_em",
        (~F.col("order_status").eqNullSafe(F.col("status_novo"))).alias("muda_status"),
    )


def _standing(order_log: DataFrame, escrow_log: DataFrame) -> DataFrame:
    """Orders of a log that are not cancelled, with the GMV and payout of their newest settlement."""
    orders = latest_per_key(order_log, ["order_sn"]).select("order_sn", _status()).filter("order_status <> 'CANCELLED'")
    settled = silver.latest_settlements(escrow_log)
    items = F.transform(
        json_array(F.col("v"), "$.order_income.items"), lambda item: silver.settlement_item_columns(item, only=("gmv_item",))[0]
    )
    paid = settled.select(
        F.col("order_sn").alias("__sn"), json_value(F.col("v"), "$.order_income.escrow_amount", "money").alias("repasse"),
        F.aggregate(items, F.lit(0).cast("decimal(28,2)"), lambda a, b: (a + F.coalesce(b, F.lit(0))).cast("decimal(28,2)")).alias("gmv"),
    )
    return orders.join(paid, F.col("order_sn") == F.col("__sn"), "left").select("order_sn", "gmv", "repasse")


def month_close_restatement(order_bronze: DataFrame, escrow_bronze: DataFrame) -> DataFrame:
    """Orders, GMV and payout of every month as known when it closed (``_fechamento``) and now (``_atual``).

    A month closes at its end in the business zone. What was loaded later is left out of its first figures.
    """
    created = json_value(parsed("raw_data"), "$.create_time", "epoch")
    months = latest_per_key(order_bronze, ["order_sn"]).select(
        F.col("order_sn").alias("__order"), local_month(created).alias("mes")
    ).filter("mes is not null")
    closes = F.to_utc_timestamp(F.add_months("mes", 1).cast("timestamp"), BUSINESS_ZONE)
    at_close = lambda log: log.join(
        months.select("__order", closes.alias("__closes")), (F.col("order_sn") == F.col("__order")) & (F.col("loaded_at") < F.col("__closes"))
    ).select(*log.columns)
    result = months
    for name, state in (("fechamento", _standing(at_close(order_bronze), at_close(escrow_bronze))), ("atual", _standing(order_bronze, escrow_bronze))):
        named = state.select(F.col("order_sn").alias(f"__{name}"), F.col("gmv").alias(f"gmv_{name}"), F.col("repasse").alias(f"repasse_{name}"))
        result = result.join(named, F.col("__order") == F.col(f"__{name}"), "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c)
    return result.groupBy("mes").agg(*(
        column for name in ("fechamento", "atual")
        for column in (F.count(f"__{name}").alias(f"pedidos_{name}"), total(f"gmv_{name}"), total(f"repasse_{name}"))
    ))
