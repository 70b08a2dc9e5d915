"""What buyers look for and buy, beside what searches and ads say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import local_date


def baskets(lines: DataFrame) -> DataFrame:
    """The different items of each order that stands, as a sorted array; ``lines`` are order lines with ``order_status``."""
    sold = lines.filter(F.col("item_id").isNotNull() & (F.col("order_status") != "CANCELLED"))
    return sold.groupBy("order_sn").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def items_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of items found in one order, and how much more often than by chance (``lift`` above 1).

    ``orders`` are ``baskets``. An order gives as many pairs as it has items to pair; they are counted before they are
    shuffled.
    """
    alone = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    others = lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))
    pairs = orders.filter(F.size("items") > 1).select(F.explode(F.flatten(F.transform("items", others))).alias("p"))
    counts = pairs.groupBy("p.item_a", "p.item_b").agg(F.count("*").alias("pedidos"))
    for side in "ab":
        counts = counts.join(alone.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"pedidos_{side}")), f"item_{side}")
    total = orders.agg(F.count("*")).scalar()
    lift = F.col("pedidos").cast("double") * total / (F.col("pedidos_a").cast("double") * F.col("pedidos_b"))
    return counts.select("item_a", "item_b", "pedidos", "pedidos_a", "pedidos_b", lift.alias("lift"))


def units_by_day(lines: DataFrame, day: str, first: int, last: int) -> DataFrame:
    """Units of each item sold from ``first`` to ``last`` days after ``day``: ``item_id``, ``day`` and ``units``.

    A sale is counted once for its item and day, then in full for every day whose window holds it.
    """
    daily = lines.filter("item_id is not null and create_time is not null").groupBy("item_id", local_date(F.col("create_time")).alias("sold")).agg(
        F.coalesce(F.sum("quantity_purchased"), F.lit(0)).alias("units")
    )
    days = F.explode(F.sequence(F.date_sub("sold", last), F.date_sub("sold", first))).alias(day)
    return daily.select("item_id", days, "units").groupBy("item_id", day).agg(F.sum("units").alias("units"))


def search_demand_vs_sales(keywords: DataFrame, terms: DataFrame, lines: DataFrame) -> DataFrame:
    """Each term's search volume beside what its items sold in the 30 days before the snapshot.

    ``terms`` has the volume per term and snapshot, ``lines`` are order lines with ``order_status`` and ``create_time``. An
    item's sales count for each of its terms.
    """
    sold = units_by_day(lines.filter(F.col("order_status") != "CANCELLED"), "data_snapshot", -30, -1)
    items = keywords.filter("item_id is not null").select("palavra", "data_snapshot", "item_id").distinct()
    found = items.join(sold, ["item_id", "data_snapshot"], "left").groupBy(
        F.col("palavra").alias("__term"), F.col("data_snapshot").alias("__at")
    ).agg(F.count("*").alias("itens"), F.count("units").alias("itens_vendidos"), F.sum("units").alias("unidades"))
    same = F.col("palavra").eqNullSafe(F.col("__term")) & F.col("data_snapshot").eqNullSafe(F.col("__at"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return terms.join(found, same, "left").select(
        "palavra", "data_snapshot", "volume_busca", none("itens"), none("itens_vendidos"), none("unidades")
    )


def ad_credit_vs_sales(ads: DataFrame, lines: DataFrame) -> DataFrame:
    """Units that ads of one item claim for a day beside those the item sold that day and in the seven days after.

    ``excede`` marks claims above all sales. Orders of every status count, as ads credit an order when it is placed.
    """
    claimed = ads.filter("qtd_itens = 1 and item_id is not null").groupBy("item_id", "data").agg(
        F.count_distinct("campaign_id").alias("campanhas"),
        F.coalesce(F.sum("valor_pedidos_diretos"), F.lit(0)).cast("decimal(20,9)").alias("unidades_anuncio"),
    )
    sold = units_by_day(lines, "data", 0, 7)
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return claimed.join(sold, ["item_id", "data"], "left").select(
        "item_id", "data", "campanhas", "unidades_anuncio", units.alias("unidades_vendidas"), (F.col("unidades_anuncio") > units).alias("excede")
    )
