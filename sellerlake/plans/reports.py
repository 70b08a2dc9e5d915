"""Period reports over the silver views and report tables.

Ratios are always recomputed from period sums (never averaged from daily
ratios), order counts are distinct order numbers, and a term's search volume is
taken once per term rather than once per item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import BUSINESS_ZONE, date_literal, instant, local_date, local_month, month_of
from sellerlake.operators.windows import rank_within
from sellerlake.types import MONEY, RATE


def _ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``round(num / den, places)`` as a rate; NULL when the divisor is 0 or NULL."""
    return F.round(F.try_divide(num.cast("decimal(28,9)"), F.nullif(den, F.lit(0)).cast("decimal(28,9)")), places).cast(RATE)


# ---------------------------------------------------------------- order lines

def sales_summary(lines: DataFrame, paid_until=None, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Distinct orders and GMV of lines paid up to a cutoff, by business month.

    A date cutoff means its first instant in UTC. Lines with missing GMV are
    counted so a gap in settlements is visible.
    """
    paid = lines.filter(F.col("pay_time").isNotNull() & (F.col("pay_time") <= instant(paid_until)))
    return paid.groupBy(local_month(F.col("pay_time"), zone).alias("month")).agg(
        F.count_distinct("order_sn").alias("orders"),
        F.sum("gmv_item").cast(MONEY).alias("gmv"),
        F.count_if(F.col("gmv_item").isNull()).alias("lines_without_gmv"),
    )


def weighted_take_rate(lines: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """``1 - sum(payout) / sum(GMV)`` per business month of creation, over orders not cancelled."""
    kept = lines.filter(
        F.col("order_status").isNotNull() & (F.col("order_status") != "CANCELLED")
        & F.col("gmv_item").isNotNull() & F.col("receita_bruta").isNotNull()
    )
    agg = kept.groupBy(local_month(F.col("create_time"), zone).alias("month")).agg(
        F.sum("gmv_item").alias("gmv"), F.sum("receita_bruta").alias("payout")
    )
    return agg.select(
        "month",
        F.col("gmv").cast(MONEY).alias("gmv"),
        F.col("payout").cast(MONEY).alias("payout"),
        F.round(F.lit(1) - F.try_divide(F.col("payout"), F.nullif(F.col("gmv"), F.lit(0))), 4).cast(RATE).alias("take_rate"),
    )


def paid_orders(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Lines of orders not cancelled; ``strict`` also requires a payment time."""
    cond = F.col("order_status").isNotNull() & (F.col("order_status") != "CANCELLED")
    if strict:
        cond = cond & F.col("pay_time").isNotNull()
    return lines.filter(cond).select("order_sn", "item_id", "model_id", "order_status", "pay_time", "gmv_item")


def stuck_orders(lines: DataFrame, as_of=None, stuck_days: int = 30) -> DataFrame:
    """Lines neither completed nor cancelled, with whole hours since their load, longest first."""
    at = instant(as_of)
    open_lines = lines.filter(
        F.col("order_status").isNull() | ~F.col("order_status").isin("COMPLETED", "CANCELLED")
    )
    return open_lines.select(
        "order_sn", "item_id", "model_id", "order_status", "create_time", "loaded_at",
        F.timestamp_diff("HOUR", F.col("loaded_at"), at).alias("hours_since_load"),
        (F.col("create_time") < at - F.make_interval(days=F.lit(stuck_days))).alias("stuck"),
    ).orderBy(F.col("hours_since_load").desc_nulls_last(), F.col("order_sn").asc())


def timezone_shift_audit(orders_df: DataFrame, zone: str = BUSINESS_ZONE, prefix_zone: str = "Asia/Singapore") -> DataFrame:
    """Share of orders whose calendar day differs between UTC and the business zone.

    Also counts which zone the order number's ``yymmdd`` prefix follows.
    """
    o = orders_df.filter(F.col("create_time").isNotNull())
    prefix = F.substring(F.col("order_sn"), 1, 6)

    def yymmdd(d: Column) -> Column:
        return F.date_format(d, "yyMMdd")

    utc_day = F.to_date(F.col("create_time"))
    agg = o.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(utc_day != local_date(F.col("create_time"), zone)).alias("shifted"),
        F.count_if(prefix == yymmdd(utc_day)).alias("prefix_utc"),
        F.count_if(prefix == yymmdd(local_date(F.col("create_time"), zone))).alias("prefix_sao_paulo"),
        F.count_if(prefix == yymmdd(local_date(F.col("create_time"), prefix_zone))).alias("prefix_singapore"),
    )
    return agg.select(
        "orders", "shifted", _ratio(F.col("shifted"), F.col("orders")).alias("shifted_share"),
        "prefix_utc", "prefix_sao_paulo", "prefix_singapore",
    )


def approx_buyers_by_month(orders_df: DataFrame, zone: str = BUSINESS_ZONE, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per business month of order creation (HyperLogLog++)."""
    o = orders_df.filter(F.col("create_time").isNotNull())
    return o.groupBy(local_month(F.col("create_time"), zone).alias("month")).agg(
        F.approx_count_distinct("buyer_username", rsd).alias("buyers")
    )


# ------------------------------------------------------------------ ads

def _between(c: str, start, end) -> Column:
    """``start <= c <= end``; an open end (None) is unbounded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(c) >= date_literal(start))
    if end is not None:
        cond = cond & (F.col(c) <= date_literal(end))
    return cond


def ad_period_ratios(ads: DataFrame, start=None, end=None) -> DataFrame:
    """Per campaign: period sums and ROI, CIR, CTR, CPC and spend per direct order from them."""
    agg = ads.filter(_between("data", start, end)).groupBy("campaign_id").agg(
        F.sum("gasto").cast(MONEY).alias("gasto"),
        F.sum("gmv_direto").cast(MONEY).alias("gmv_direto"),
        F.sum("impressoes").alias("impressoes"),
        F.sum("cliques").alias("cliques"),
        F.sum("pedidos_diretos").alias("pedidos_diretos"),
    )
    return agg.select(
        "campaign_id", "gasto", "gmv_direto", "impressoes", "cliques", "pedidos_diretos",
        _ratio(F.col("gmv_direto"), F.col("gasto")).alias("roi"),
        _ratio(F.col("gasto"), F.col("gmv_direto")).alias("cir"),
        _ratio(F.col("cliques"), F.col("impressoes")).alias("ctr"),
        _ratio(F.col("gasto"), F.col("cliques")).alias("cpc"),
        _ratio(F.col("gasto"), F.col("pedidos_diretos")).alias("cost_per_direct_order"),
    )


def spend_by_campaign(campaign_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Spend and active days per campaign in a period, with its latest name and type."""
    latest = F.max_by(F.struct("nome_anuncio", "tipo_anuncio"), F.col("data"))
    agg = campaign_daily.filter(_between("data", start, end)).groupBy("campaign_id").agg(
        F.sum("gasto").alias("gasto"), F.count(F.lit(1)).alias("days"), latest.alias("__latest")
    )
    return agg.filter(F.col("gasto") > 0).select(
        "campaign_id",
        F.col("__latest.nome_anuncio").alias("nome_anuncio"),
        F.col("__latest.tipo_anuncio").alias("tipo_anuncio"),
        F.col("gasto").cast(MONEY).alias("gasto"),
        "days",
    ).orderBy(F.col("gasto").desc(), F.col("campaign_id").asc())


def reconcile_totals(shop: DataFrame, campaigns: DataFrame, start=None, end=None, tolerance: Decimal = Decimal("1.00")) -> DataFrame:
    """Compare a period's shop-level spend with the campaign sum: match, campaigns lower or higher."""
    s = shop.filter(_between("data", start, end)).agg(F.coalesce(F.sum("gasto"), F.lit(0)).alias("shop"))
    c = campaigns.filter(_between("data", start, end)).agg(F.coalesce(F.sum("gasto"), F.lit(0)).alias("campaigns"))
    both = s.crossJoin(c)  # two one-row aggregates
    gap = F.col("campaigns") - F.col("shop")
    tol = F.lit(tolerance)
    return both.select(
        F.col("shop").cast(MONEY).alias("shop"),
        F.col("campaigns").cast(MONEY).alias("campaigns"),
        gap.cast(MONEY).alias("gap"),
        F.when(F.abs(gap) <= tol, "match").when(gap < -tol, "campaigns_lower").otherwise("campaigns_higher").alias("verdict"),
    )


def control_totals(shop: DataFrame, controls: DataFrame, threshold: Decimal = Decimal("0.02")) -> DataFrame:
    """Compare each control period's shop spend with a known figure; a match is a gap under 0.02.

    ``controls`` has ``label, start, end, expected``. It is a short hand-kept
    list, so it is broadcast for the range join; the daily series is scanned once.
    """
    c = F.broadcast(controls.select("label", F.col("start").cast("date").alias("start"), F.col("end").cast("date").alias("end"), F.col("expected").cast(MONEY).alias("expected")))
    days = shop.select("data", "gasto")
    joined = c.join(days, (days["data"] >= c["start"]) & (days["data"] <= c["end"]), "left")
    agg = joined.groupBy("label", "expected").agg(F.coalesce(F.sum("gasto"), F.lit(0)).cast(MONEY).alias("actual"))
    gap = (F.col("actual") - F.col("expected")).cast(MONEY)
    return agg.select("label", "expected", "actual", gap.alias("gap"), (F.abs(gap) < F.lit(threshold)).alias("matches"))


def day_coverage(shop: DataFrame, start=None, end=None) -> DataFrame:
    """Expected, present, zero-spend and missing days of the shop series in a period.

    An open end of the period is the first or last day of the series. The
    calendar has one row per day of the period, so it grows with the period,
    never with the data.
    """
    bounds = shop.agg(F.min("data").alias("__s"), F.max("data").alias("__e"))
    s = date_literal(start) if start is not None else F.col("__s")
    e = date_literal(end) if end is not None else F.col("__e")
    calendar = bounds.select(F.explode(F.sequence(s, e)).alias("day"))
    present = shop.filter(_between("data", start, end)).groupBy("data").agg(
        F.count_if(F.col("gasto") == 0).alias("zero_rows")
    )
    joined = calendar.join(present, calendar["day"] == present["data"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("expected_days"),
        F.count("data").alias("present_days"),
        F.count_if(F.col("zero_rows") > 0).alias("zero_spend_days"),
        F.count_if(F.col("data").isNull()).alias("missing_days"),
        F.min(F.when(F.col("data").isNull(), F.col("day"))).alias("first_missing"),
    )


def campaign_item_counts(settings: DataFrame) -> DataFrame:
    """Items per campaign and how many campaigns advertise more than one item."""
    per = settings.select(
        "campaign_id", "qtd_itens", F.coalesce(F.col("qtd_itens") > 1, F.lit(False)).alias("multi_item")
    )
    total = per.agg(F.count_if("multi_item").alias("campaigns_with_several"))
    return per.crossJoin(total)  # one-row total attached to every campaign


def attribution_audit(ads: DataFrame) -> DataFrame:
    """Among campaign-days with positive direct GMV, how many report broad equal to direct."""
    pos = ads.filter(F.col("gmv_direto") > 0)
    equal = (F.col("gmv_amplo") == F.col("gmv_direto")) & (F.col("pedidos_amplos") == F.col("pedidos_diretos"))
    return pos.agg(
        F.count(F.lit(1)).alias("rows_positive"),
        F.count_if(equal).alias("equal_rows"),
        F.coalesce(F.sum(F.when(equal, F.col("gmv_direto"))), F.lit(0)).cast(MONEY).alias("equal_gmv"),
        F.coalesce(F.sum(F.when(equal, F.col("pedidos_diretos"))), F.lit(0)).cast("bigint").alias("equal_orders"),
    )


def implied_unit_price(ads: DataFrame, items: DataFrame) -> DataFrame:
    """Direct GMV per attributed unit per single-item campaign, beside the item's real prices.

    ``items`` are order lines with their ``order_status``; those of cancelled orders are left out.
    """
    camp = ads.filter(F.col("item_id").isNotNull()).groupBy("campaign_id").agg(
        F.max("item_id").alias("item_id"),
        F.sum("gmv_direto").alias("gmv_direto"),
        F.sum("valor_pedidos_diretos").alias("units"),
    )
    not_cancelled = F.col("order_status").isNull() | (F.col("order_status") != "CANCELLED")
    sold = items.filter(F.col("order_sn").isNotNull() & not_cancelled).groupBy("item_id").agg(
        F.min("discounted_price").alias("min_price"),
        F.max("discounted_price").alias("max_price"),
        F.round(F.try_divide(F.sum("quantity_purchased").cast("decimal(28,2)"), F.count_distinct("order_sn").cast("decimal(28,2)")), 2).cast(MONEY).alias("units_per_order"),
    )
    joined = camp.join(sold, "item_id", "left")
    return joined.select(
        "campaign_id", "item_id",
        F.col("gmv_direto").cast(MONEY).alias("gmv_direto"),
        F.col("units").cast(RATE).alias("units"),
        F.round(F.try_divide(F.col("gmv_direto").cast("decimal(28,9)"), F.nullif(F.col("units"), F.lit(0)).cast("decimal(28,9)")), 2).cast(MONEY).alias("implied_price"),
        "min_price", "max_price", "units_per_order",
    )


def campaign_labels(ads: DataFrame) -> DataFrame:
    """The trailing ``[label]`` of each ad name, and whether the campaign is a group campaign."""
    distinct = ads.groupBy("campaign_id", "nome_anuncio").agg(
        F.max(F.col("qtd_itens").isNull().cast("int")).alias("__group")
    )
    label = F.nullif(F.regexp_extract(F.col("nome_anuncio"), r"\[([^\[\]]*)\]\z", 1), F.lit(""))
    return distinct.select("campaign_id", "nome_anuncio", label.alias("label"), (F.col("__group") == 1).alias("is_group"))


def json_field_profile(bronze: DataFrame, col: str = "raw_data") -> DataFrame:
    """Name, JSON type, count and smallest sample of each top-level payload field."""
    fields = bronze.select(
        F.explode(F.try_variant_get(F.parse_json(col), "$", "map<string,variant>")).alias("field", "value")
    )
    kind = F.schema_of_variant(F.col("value"))
    json_type = (
        F.when(F.is_variant_null(F.col("value")), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "number_integer")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number_decimal")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise(F.lower(kind))
    )
    typed = fields.select(
        "field",
        json_type.alias("json_type"),
        F.when(~F.is_variant_null(F.col("value")), F.to_json(F.col("value"))).alias("text"),
        F.try_variant_get(F.col("value"), "$", "decimal(38,9)").alias("number"),
    )
    # Numbers are compared by value, everything else by its JSON text.
    sample = F.when(
        F.col("json_type").startswith("number"), F.min_by("text", "number")
    ).otherwise(F.min("text"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("rows"), sample.alias("sample"))


def load_audit(bronze: DataFrame) -> DataFrame:
    """Rows, rows without load time, distinct loads, oldest and newest load of a bronze log."""
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at").isNull()).alias("null_loaded_at"),
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
        F.count_if(F.col("extraction_date").isNull()).alias("null_extraction_date"),
    )


# -------------------------------------------------------------- keywords

def term_volume(keywords_df: DataFrame) -> DataFrame:
    """Search volume per term and snapshot: the maximum over items, and the item count."""
    return keywords_df.groupBy("palavra", "data_snapshot").agg(
        F.max("volume_busca").alias("volume_busca"), F.count_distinct("item_id").alias("items")
    )


def top_keywords(terms: DataFrame, k: int = 10, contains: str | None = None) -> DataFrame:
    """The ``k`` highest-volume terms of one snapshot's terms, optionally filtered case-blind."""
    if contains is not None:
        terms = terms.filter(F.lower(F.col("palavra")).contains(contains.lower()))
    w = Window.orderBy(F.col("volume_busca").desc_nulls_last(), F.col("palavra").asc())
    # A global rank: the top k rows per partition are kept before the single
    # ranking task, so only k rows per partition reach it.
    return terms.select("palavra", "volume_busca").withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= k
    ).select("rank", "palavra", "volume_busca")


def top_keywords_per_item(trends: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most searched terms per item and snapshot."""
    return trends.filter(F.col("posicao_no_item") <= k).select(
        "item_id", "data_snapshot", "posicao_no_item", "palavra", "volume_busca"
    )


def keyword_dropouts(keywords_df: DataFrame, cap: int = 50) -> DataFrame:
    """Keywords absent from an item's next snapshot: 'lost' under the cap, 'inconclusive' at it.

    A keyword is absent where the snapshot that it is next seen in is not the item's next one.
    """
    snaps = keywords_df.groupBy("item_id", "data_snapshot").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("item_id").orderBy("data_snapshot")
    nxt = snaps.select(
        "item_id", "data_snapshot",
        F.lead("data_snapshot").over(w).alias("next_snapshot"),
        F.lead("n").over(w).alias("next_count"),
    ).filter(F.col("next_snapshot").isNotNull())
    same_keyword = Window.partitionBy("item_id", "palavra").orderBy("data_snapshot")
    seen = keywords_df.select("item_id", "palavra", "data_snapshot", F.lead("data_snapshot").over(same_keyword).alias("seen_next"))
    present = F.col("palavra").isNotNull() & F.col("seen_next").eqNullSafe(F.col("next_snapshot"))
    return seen.join(nxt, ["item_id", "data_snapshot"]).filter(~present).select(
        "item_id", "palavra", "data_snapshot", "next_snapshot", "next_count",
        F.when(F.col("next_count") >= cap, "inconclusive").otherwise("lost").alias("verdict"),
    )


def keyword_volume_quantiles(terms: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of term search volume per snapshot (rank error about 1/accuracy)."""
    q = F.percentile_approx("volume_busca", [0.25, 0.5, 0.75], accuracy)
    agg = terms.filter(F.col("volume_busca").isNotNull()).groupBy("data_snapshot").agg(q.alias("q"))
    return agg.select("data_snapshot", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def keyword_snapshot_compare(keywords_df: DataFrame, first, second) -> DataFrame:
    """Item-term pairs present at both snapshots, and whether their volume changed."""
    a = keywords_df.filter(F.col("data_snapshot") == date_literal(first)).select("item_id", "palavra", F.col("volume_busca").alias("volume_1"))
    b = keywords_df.filter(F.col("data_snapshot") == date_literal(second)).select("item_id", "palavra", F.col("volume_busca").alias("volume_2"))
    return a.join(b, ["item_id", "palavra"]).select(
        "item_id", "palavra", "volume_1", "volume_2", (~F.col("volume_1").eqNullSafe(F.col("volume_2"))).alias("changed")
    )


# ------------------------------------------------------------ sets of ids

def item_universe(items: DataFrame, settings: DataFrame, newest_keywords: DataFrame) -> DataFrame:
    """Distinct items ever sold or advertised plus the newest snapshot's catalogue, with where each comes from."""
    catalog = newest_keywords.filter(F.col("no_catalogo")).select("item_id", F.lit(4).alias("bit"))
    tagged = (
        items.select("item_id", F.lit(1).alias("bit"))
        .unionByName(settings.select("item_id", F.lit(2).alias("bit")))
        .unionByName(catalog)
        .filter(F.col("item_id").isNotNull())
    )
    flags = tagged.groupBy("item_id").agg(F.bit_or("bit").alias("b"))
    return flags.select(
        "item_id",
        (F.col("b").bitwiseAND(1) > 0).alias("sold"),
        (F.col("b").bitwiseAND(2) > 0).alias("advertised"),
        (F.col("b").bitwiseAND(4) > 0).alias("in_catalog"),
    )


def set_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Ids in both sets, only the first, or only the second, with the count of each side."""
    tagged = a.select(F.col(key), F.lit(1).alias("bit")).unionByName(b.select(F.col(key), F.lit(2).alias("bit")))
    flags = tagged.filter(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or("bit").alias("b"))
    sided = flags.select(
        key, F.when(F.col("b") == 3, "both").when(F.col("b") == 1, "only_a").otherwise("only_b").alias("side")
    )
    counts = sided.groupBy("side").agg(F.count(F.lit(1)).alias("side_count"))
    return sided.join(F.broadcast(counts), "side").select(key, "side", "side_count")  # at most three rows


def extend_campaign_ids(listed: DataFrame, extras: DataFrame) -> DataFrame:
    """Listed campaign ids plus hand-registered ones, marking extras that were already listed."""
    tagged = listed.select("campaign_id", F.lit(1).alias("bit")).unionByName(
        extras.select(F.col("campaign_id").cast("bigint").alias("campaign_id"), F.lit(2).alias("bit"))
    )
    flags = tagged.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.bit_or("bit").alias("b"))
    return flags.select(
        "campaign_id",
        F.when(F.col("b").bitwiseAND(1) > 0, "listed").otherwise("extra").alias("origin"),
        (F.col("b").bitwiseAND(2) > 0).alias("also_extra"),
    )


def id_provenance(listings: dict[str, DataFrame], baseline: str, key: str = "campaign_id") -> DataFrame:
    """For ids absent from the baseline listing, the sorted names of the listings they appear in."""
    tagged = None
    for name, df in listings.items():
        part = df.select(F.col(key).cast("bigint").alias(key), F.lit(name).alias("listing"))
        tagged = part if tagged is None else tagged.unionByName(part)
    grouped = tagged.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set("listing")).alias("listings"))
    return grouped.filter(~F.array_contains("listings", baseline))


def labelled_totals(sources: dict[str, DataFrame], value: str = "total") -> DataFrame:
    """One labelled, rounded total per source, stacked (each input is a one-column DataFrame)."""
    out = None
    for label, df in sources.items():
        part = df.agg(F.coalesce(F.round(F.sum(df.columns[0]), 2), F.lit(0)).cast(MONEY).alias(value)).select(
            F.lit(label).alias("source"), value
        )
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- profit and loss

def monthly_pnl(lines: DataFrame, shop: DataFrame, expenses: DataFrame, as_of=None, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Monthly result: contribution margin of paid orders less shop ad spend and operating expenses.

    margin = allocated payout - tax (GMV - after-tax GMV) - cost of goods; 0 in
    a month without sales and NULL when any line lacks its cost. Months run from
    the earliest month with any data to the month of ``as_of``.
    """
    paid = lines.filter(
        F.col("pay_time").isNotNull() & F.col("order_status").isNotNull() & (F.col("order_status") != "CANCELLED")
    )
    sales = paid.groupBy(local_month(F.col("pay_time"), zone).alias("month")).agg(
        (
            F.coalesce(F.sum("receita_bruta"), F.lit(0))
            - F.coalesce(F.sum(F.col("gmv_item") - F.col("receita_liquida")), F.lit(0))
            - F.coalesce(F.sum("cmv_total"), F.lit(0))
        ).alias("margin_raw"),
        F.count_if(F.col("cmv_total").isNull()).alias("missing_cost"),
    )
    ads = shop.groupBy(month_of(F.col("data")).alias("month")).agg(F.sum("gasto").alias("ad_spend"))
    exp = expenses.groupBy(month_of(F.col("competencia")).alias("month")).agg(F.sum("valor").alias("expenses"))
    if as_of is None:
        end_month = local_month(F.current_timestamp(), zone)
    elif isinstance(as_of, dt.datetime):
        end_month = local_month(instant(as_of), zone)
    else:
        end_month = month_of(date_literal(as_of))
    sums = ["margin_raw", "missing_cost", "ad_spend", "expenses"]
    stacked = sales.unionByName(ads, allowMissingColumns=True).unionByName(exp, allowMissingColumns=True)
    # Each source has at most one row a month, so the maximum is its value.
    monthly = stacked.filter(F.col("month") <= end_month).groupBy("month").agg(*(F.max(c).alias(c) for c in sums))
    # Every month also stands for the months without data that follow it. This window sees one row a month.
    following = F.coalesce(F.lead("month").over(Window.orderBy("month")), F.add_months(end_month, 1))
    spans = monthly.withColumn("__until", F.add_months(following, -1))
    calendar = spans.select(
        F.explode(F.sequence("month", "__until", F.expr("INTERVAL 1 MONTH"))).alias("__month"), "month", *sums
    )
    own = F.col("__month") == F.col("month")
    joined = calendar.select(F.col("__month").alias("month"), *(F.when(own, F.col(c)).alias(c) for c in sums))
    margin = F.when(F.col("missing_cost") > 0, F.lit(None)).otherwise(F.coalesce(F.col("margin_raw"), F.lit(0)))
    out = joined.select(
        "month",
        margin.cast(MONEY).alias("margin"),
        F.coalesce(F.col("ad_spend"), F.lit(0)).cast(MONEY).alias("ad_spend"),
        F.col("expenses").cast(MONEY).alias("expenses"),
    )
    return out.withColumn("result", (F.col("margin") - F.col("ad_spend") - F.col("expenses")).cast(MONEY))


def shared_expense_allocation(expenses: DataFrame, lines: DataFrame, shared: str = "comum", zone: str = BUSINESS_ZONE) -> DataFrame:
    """Spread each month's shared expenses over channels in proportion to their revenue."""
    exp = expenses.withColumn("month", month_of(F.col("competencia")))
    shared_m = exp.filter(F.col("canal") == shared).groupBy("month").agg(F.sum("valor").alias("shared"))
    direct = exp.groupBy("month", "canal").agg(F.sum("valor").alias("direct"))
    paid = lines.filter(F.col("pay_time").isNotNull())
    revenue = paid.groupBy(local_month(F.col("pay_time"), zone).alias("month"), "canal").agg(
        F.sum("receita_bruta").alias("revenue")
    )
    w = Window.partitionBy("month")  # a month has one row per channel
    with_total = revenue.withColumn("__total", F.sum("revenue").over(w))
    rows = with_total.join(shared_m, "month", "left").join(direct, ["month", "canal"], "left")
    allocated = F.round(
        F.try_divide(
            (F.col("shared") * F.col("revenue")).cast("decimal(28,4)"),
            F.nullif(F.col("__total"), F.lit(0)).cast(MONEY),
        ),
        2,
    )
    chan = rows.select(
        "month", "canal", F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("direct").cast(MONEY).alias("direct"), allocated.cast(MONEY).alias("allocated"),
    )
    orphan = shared_m.join(revenue.select("month").distinct(), "month", "left_anti").join(
        direct.filter(F.col("canal") == shared), "month", "left"
    )
    orphan_rows = orphan.select(
        "month", F.lit(shared).alias("canal"), F.lit(None).cast(MONEY).alias("revenue"),
        F.col("direct").cast(MONEY).alias("direct"), F.col("shared").cast(MONEY).alias("allocated"),
    )
    return chan.unionByName(orphan_rows)


def amortize(contracts: DataFrame) -> DataFrame:
    """One row per service contract and month of its term, with that month's part of the total.

    Every month but the last gets the total over the months, cut to whole cents toward zero; the last gets what
    is left, so a contract's months add up to its total. Contracts without a start, a total or at least one
    month give no rows.
    """
    known = contracts.filter("inicio is not null and valor_total is not null and meses >= 1")
    cents = (F.col("valor_total") * 100).cast("bigint")
    share = F.expr("(cast(valor_total * 100 as bigint)) div meses")  # whole cents, toward zero
    parts = known.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("meses"))).alias("parcela"))
    value = F.when(F.col("parcela") == F.col("meses"), cents - share * (F.col("meses") - 1)).otherwise(share)
    return parts.select(
        "contrato_id", "parcela",
        F.add_months(F.trunc("inicio", "month"), (F.col("parcela") - 1).cast("int")).alias("competencia"),
        "canal", "categoria", "descricao", (value.cast("decimal(20,0)") / 100).cast(MONEY).alias("valor"),
    )


def item_profitability(lines: DataFrame, ads: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Per item and business month: units, GMV, payout and margin beside its single-item ad spend."""
    sold = lines.filter(F.col("order_status").isNull() | (F.col("order_status") != "CANCELLED"))
    sales = sold.groupBy("item_id", local_month(F.col("create_time"), zone).alias("month")).agg(
        F.sum("quantity_purchased").alias("units"),
        F.sum("gmv_item").alias("gmv"),
        F.sum("receita_bruta").alias("payout"),
        F.when(F.count_if(F.col("margem_item").isNull()) == 0, F.sum("margem_item")).alias("margin"),
    )
    spend = ads.filter(F.col("qtd_itens") == 1).groupBy("item_id", month_of(F.col("data")).alias("month")).agg(
        F.sum("gasto").alias("ad_spend")
    )
    joined = sales.join(spend, ["item_id", "month"], "full_outer")
    return joined.select(
        "item_id", "month",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.coalesce(F.col("payout"), F.lit(0)).cast(MONEY).alias("payout"),
        F.col("margin").cast(MONEY).alias("margin"),
        F.coalesce(F.col("ad_spend"), F.lit(0)).cast(MONEY).alias("ad_spend"),
    )


def field_lookup(dictionary: DataFrame, table_name: str, fields: Sequence[str], preview: int = 60) -> DataFrame:
    """Dictionary entries for the given fields of one table, with a short description preview."""
    return dictionary.filter((F.col("tabela") == table_name) & F.col("campo").isin(list(fields))).select(
        "tabela", "campo", "grupo", F.substring(F.col("descricao"), 1, preview).alias("preview")
    )


def rebuild_comparison(current: DataFrame, candidate: DataFrame, keys: Sequence[str], new_column: str) -> DataFrame:
    """Compare two builds of one table in a single pass over both.

    One row: the rows of each build, the candidate's NULLs in ``new_column``
    (as ``null_<new_column>``),
    and candidate rows whose key (NULL parts equal) has no row in the current
    build. Both builds are stacked and grouped by the key, so no join is
    planned and a hot key is pre-aggregated on the map side.
    """
    side = "__candidate"
    stacked = current.select(*keys, F.lit(None).cast("boolean").alias("__null_new"), F.lit(False).alias(side)).unionByName(
        candidate.select(*keys, F.col(new_column).isNull().alias("__null_new"), F.lit(True).alias(side))
    )
    per_key = stacked.groupBy(*keys).agg(
        F.count_if(~F.col(side)).alias("__current"),
        F.count_if(F.col(side)).alias("__candidate_rows"),
        F.count_if(F.col(side) & F.col("__null_new")).alias("__nulls"),
    )
    return per_key.agg(
        F.sum("__current").cast("bigint").alias("current_rows"),
        F.sum("__candidate_rows").cast("bigint").alias("candidate_rows"),
        F.sum("__nulls").cast("bigint").alias(f"null_{new_column}"),
        F.sum(F.when(F.col("__current") == 0, F.col("__candidate_rows")).otherwise(0)).cast("bigint").alias("unmatched"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in
          ["current_rows", "candidate_rows", f"null_{new_column}", "unmatched"]]
    )


def run_log_summary(log: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per automated agent over the ``days`` before ``as_of``: runs, runs with a finding, tickets, minutes.

    ``log`` has ``agent, started_at, had_finding, tickets_opened, minutes``.
    Minutes are summed to one decimal; the busiest agent comes first.
    """
    at = instant(as_of)
    recent = log.filter((F.col("started_at") > at - F.make_interval(days=F.lit(days))) & (F.col("started_at") <= at))
    return recent.groupBy("agent").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("had_finding")).alias("runs_with_finding"),
        F.coalesce(F.sum("tickets_opened"), F.lit(0)).cast("bigint").alias("tickets_opened"),
        F.round(F.sum("minutes"), 1).cast("decimal(18,1)").alias("minutes"),
    ).orderBy(F.col("runs").desc(), F.col("agent"))


def missing_costs(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """SKUs of order lines sold without a cost in force, and whether the cost table knows them at all."""
    sold = lines.filter(F.col("cmv_unitario").isNull() & (F.col("order_status") != "CANCELLED"))
    per_sku = sold.groupBy("sku_custo").agg(
        F.count("*").alias("linhas"), F.count_distinct("order_sn").alias("pedidos"),
        F.sum("quantity_purchased").cast("bigint").alias("unidades"),
        F.sum("receita_item").cast("decimal(28,2)").alias("receita"),
        F.min("create_time").alias("primeira_venda"), F.max("create_time").alias("ultima_venda"),
    )
    known = costs.select(F.col("sku").alias("sku_custo"), F.lit(True).alias("tem_custo")).distinct()
    return per_sku.join(known, "sku_custo", "left").withColumn("tem_custo", F.coalesce("tem_custo", F.lit(False)))


def unsettled_orders(orders: DataFrame, settlements: DataFrame, as_of, late_hours: int = 720) -> DataFrame:
    """Orders sold that have no payout yet, with their age in whole days at ``as_of``.

    ``sem_repasse``: no settlement at all; ``sem_valor``: one without an amount. A payout of 0 has arrived.
    """
    at = instant(as_of)
    sold = orders.filter(~F.col("order_status").isin("CANCELLED", "UNPAID"))
    paid = settlements.select("order_sn", "escrow_amount", F.lit(True).alias("__settled"))
    return sold.join(paid, "order_sn", "left").filter(F.col("escrow_amount").isNull()).select(
        "order_sn", "order_status", "create_time", "total_amount",
        F.when(F.col("__settled"), "sem_valor").otherwise("sem_repasse").alias("motivo"),
        F.timestamp_diff("DAY", F.col("create_time"), at).alias("dias"),
        (F.col("create_time") < at - F.make_interval(hours=F.lit(late_hours))).alias("atrasado"),
    )
