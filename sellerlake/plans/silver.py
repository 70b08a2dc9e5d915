"""Silver views: the typed latest version of each entity in the bronze logs.

Each bronze log holds one row per load of an entity: its key, the raw JSON
payload, the run's ``extraction_date`` and the load's ``loaded_at``. A silver
view keeps the newest version of each key (see operators.dedup) and reads the
payload fields as typed columns. Deduplication always happens before an item
array is exploded: an order is replaced whole, so a line missing from its
newest version must disappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import EXTRACTION_OFFSET, local_date
from sellerlake.functions.json import field_columns, json_array, json_text, json_value, parsed
from sellerlake.operators.dedup import latest_per_key
from sellerlake.operators.ordinal import ordinal_within
from sellerlake.types import MONEY

# Order header fields: output column, JSON path, kind.
ORDER_FIELDS = [
    ("order_status", "$.order_status", "string"),
    ("create_time", "$.create_time", "epoch"),
    ("pay_time", "$.pay_time", "epoch"),
    ("payment_method", "$.payment_method", "string"),
    ("buyer_username", "$.buyer_username", "string"),
    ("total_amount", "$.total_amount", "money"),
    ("actual_shipping_fee", "$.actual_shipping_fee", "money"),
    ("shipping_carrier", "$.shipping_carrier", "string"),
]

# Settlement header fields, under order_income.
SETTLEMENT_FIELDS = [
    ("commission_fee", "$.order_income.commission_fee", "money"),
    ("net_commission_fee", "$.order_income.net_commission_fee", "money"),
    ("escrow_amount", "$.order_income.escrow_amount", "money"),
    ("frete_custo_real", "$.order_income.actual_shipping_fee", "money"),
    ("frete_pago_comprador", "$.order_income.buyer_paid_shipping_fee", "money"),
    ("valor_pago_produto", "$.order_income.cost_of_goods_sold", "money"),
]

# Shop-level ad metrics per day.
SHOP_ADS_FIELDS = [
    ("data", "$.date_iso", "date"),
    ("impressoes", "$.impression", "bigint"),
    ("cliques", "$.clicks", "bigint"),
    ("ctr", "$.ctr", "rate"),
    ("pedidos_diretos", "$.direct_order", "bigint"),
    ("pedidos_amplos", "$.broad_order", "bigint"),
    ("itens_diretos", "$.direct_item_sold", "bigint"),
    ("itens_amplos", "$.broad_item_sold", "bigint"),
    ("gasto", "$.expense", "money"),
    ("gmv_direto", "$.direct_gmv", "money"),
    ("gmv_amplo", "$.broad_gmv", "money"),
    ("roas_direto", "$.direct_roas", "rate"),
    ("roas_amplo", "$.broad_roas", "rate"),
    ("conversao_direta", "$.direct_conversions", "rate"),
    ("conversao_ampla", "$.broad_conversions", "rate"),
    ("custo_por_conversao", "$.cost_per_conversion", "rate"),
]

# Campaign-day ad metrics. Ratios are kept as the platform reports them.
CAMPAIGN_ADS_FIELDS = [
    ("campaign_id", "$.campaign_id", "bigint"),
    ("data", "$.date_iso", "date"),
    ("nome_anuncio", "$.ad_name", "string"),
    ("tipo_anuncio", "$.ad_type", "string"),
    ("posicionamento", "$.campaign_placement", "string"),
    ("impressoes", "$.impression", "bigint"),
    ("cliques", "$.clicks", "bigint"),
    ("ctr", "$.ctr", "rate"),
    ("gasto", "$.expense", "money"),
    ("custo_por_clique", "$.cpc", "rate"),
    ("taxa_conversao", "$.cr", "rate"),
    ("custo_por_conversao_direta", "$.cpdc", "rate"),
    ("pedidos_diretos", "$.direct_order", "bigint"),
    ("gmv_direto", "$.direct_gmv", "money"),
    ("roi_direto", "$.direct_roi", "rate"),
    ("cir_direto", "$.direct_cir", "rate"),
    ("pedidos_amplos", "$.broad_order", "bigint"),
    ("gmv_amplo", "$.broad_gmv", "money"),
    ("roi_amplo", "$.broad_roi", "rate"),
    ("cir_amplo", "$.broad_cir", "rate"),
    ("valor_pedidos_diretos", "$.direct_order_amount", "rate"),
    ("valor_pedidos_amplos", "$.broad_order_amount", "rate"),
]

CAMPAIGN_SETTING_FIELDS = [
    ("campaign_id", "$.campaign_id", "bigint"),
    ("nome_anuncio", "$.common_info.ad_name", "string"),
    ("tipo_anuncio", "$.common_info.ad_type", "string"),
    ("status", "$.common_info.campaign_status", "string"),
    ("metodo_lance", "$.common_info.bidding_method", "string"),
    ("posicionamento", "$.common_info.campaign_placement", "string"),
    ("orcamento", "$.common_info.campaign_budget", "money"),
]

KEYWORD_FIELDS = [
    ("item_id", "$.item_id", "bigint"),
    ("palavra", "$.keyword", "string"),
    ("data_snapshot", "$.data_snapshot", "date"),
    ("volume_busca", "$.search_volume", "bigint"),
    ("qualidade", "$.quality_score", "bigint"),
    ("lance_sugerido", "$.suggested_bid", "rate"),
    ("no_catalogo", "$.no_catalogo", "boolean"),
]

VERSION = ["extraction_date", "loaded_at"]


def blank_to_null(c, trim: bool = True):
    """NULL when the text is empty (after trimming spaces when ``trim``), else the text as given."""
    probe = F.trim(c) if trim else c
    return F.when(probe != "", c)


def latest_orders(order_bronze: DataFrame) -> DataFrame:
    """Newest version of each order: the bronze row plus its parsed payload ``v``."""
    latest = latest_per_key(order_bronze, ["order_sn"])
    return latest.select("order_sn", "extraction_date", "loaded_at", parsed("raw_data").alias("v"))


def orders(order_bronze: DataFrame) -> DataFrame:
    """Latest header per order: status, creation and payment times, buyer, amounts, carrier."""
    return orders_from_latest(latest_orders(order_bronze))


def orders_from_latest(latest: DataFrame) -> DataFrame:
    v = F.col("v")
    return latest.select("order_sn", *field_columns(v, ORDER_FIELDS), *VERSION)


ITEM_FIELDS = [
    ("item_id", "$.item_id", "bigint"),
    ("model_id", "$.model_id", "bigint"),
    ("item_sku", "$.item_sku", "string"),
    ("item_name", "$.item_name", "string"),
    ("model_sku", "$.model_sku", "string"),
    ("model_name", "$.model_name", "string"),
    ("quantity_purchased", "$.model_quantity_purchased", "bigint"),
    ("preco_tabela", "$.model_original_price", "money"),
    ("discounted_price", "$.model_discounted_price", "money"),
]


def item_columns(item) -> list:
    """Typed order-line columns of one ``item_list`` element (prices are per unit)."""
    cols = {name: json_value(item, path, kind) for name, path, kind in ITEM_FIELDS}
    model_sku = blank_to_null(cols["model_sku"])
    return [
        cols["item_id"].alias("item_id"),
        cols["model_id"].alias("model_id"),
        cols["item_sku"].alias("item_sku"),
        cols["item_name"].alias("item_name"),
        model_sku.alias("model_sku"),
        blank_to_null(cols["model_name"]).alias("model_name"),
        F.coalesce(model_sku, blank_to_null(cols["item_sku"], trim=False)).alias("sku_custo"),
        cols["quantity_purchased"].alias("quantity_purchased"),
        cols["preco_tabela"].alias("preco_tabela"),
        cols["discounted_price"].alias("discounted_price"),
    ]


def order_items(order_bronze: DataFrame) -> DataFrame:
    """Lines of each order's newest version, with the costing SKU and unit prices."""
    return order_items_from_latest(latest_orders(order_bronze))


def order_items_from_latest(latest: DataFrame, header: list[str] = ()) -> DataFrame:
    """Explode ``item_list`` of the newest versions; ``header`` adds order-level fields."""
    v = F.col("v")
    head = [c for c in ORDER_FIELDS if c[0] in header]
    exploded = latest.select(
        "order_sn", *VERSION, *field_columns(v, head),
        F.posexplode(json_array(v, "$.item_list")).alias("pos", "item"),
    )
    return exploded.select(
        "order_sn", "pos", *item_columns(F.col("item")), *VERSION, *[h[0] for h in head]
    )


def customer_orders(orders_df: DataFrame) -> DataFrame:
    """Number each buyer's orders by creation time; the first is 'Novo', later ones 'Recorrente'.

    Orders without a buyer are left out; cancelled orders count. Equal creation
    times are ordered by order number, and unknown times come last. A buyer's
    orders are numbered by creation day, so that none is sorted in one task.
    """
    buyers = orders_df.filter(F.col("buyer_username").isNotNull()).select("order_sn", "buyer_username", "create_time")
    numbered = ordinal_within(
        buyers, ["buyer_username"], F.to_date("create_time"),
        [F.col("create_time").asc_nulls_last(), F.col("order_sn").asc()], "order_sequence_number",
    )
    return numbered.select(
        "order_sn", "buyer_username", "order_sequence_number",
        F.when(F.col("order_sequence_number") == 1, F.lit("Novo")).otherwise(F.lit("Recorrente")).alias("customer_type"),
    )


def latest_settlements(escrow_bronze: DataFrame) -> DataFrame:
    latest = latest_per_key(escrow_bronze, ["order_sn"])
    return latest.select("order_sn", "extraction_date", "loaded_at", parsed("raw_data").alias("v"))


def settlements(escrow_bronze: DataFrame) -> DataFrame:
    """Latest order-level settlement amounts per order."""
    latest = latest_settlements(escrow_bronze)
    return latest.select("order_sn", *field_columns(F.col("v"), SETTLEMENT_FIELDS), "extraction_date")


SETTLEMENT_ITEM_FIELDS = [
    ("item_id", "$.item_id", "bigint"),
    ("model_id", "$.model_id", "bigint"),
    ("model_sku", "$.model_sku", "string"),
    ("quantity_purchased", "$.quantity_purchased", "bigint"),
    ("preco_original_linha", "$.original_price", "money"),
    ("preco_desconto_linha", "$.discounted_price", "money"),
    ("desconto_vendedor", "$.seller_discount", "money"),
    ("cupom_vendedor", "$.discount_from_voucher_seller", "money"),
    ("cupom_shopee", "$.discount_from_voucher_shopee", "money"),
]


def settlement_item_columns(item, only: tuple[str, ...] | None = None) -> list:
    """Typed settlement-line columns (prices are line totals) and the line GMV.

    GMV is the discounted line price less the seller's voucher; the platform's
    voucher is a rebate and is not deducted.
    """
    cols = {name: json_value(item, path, kind) for name, path, kind in SETTLEMENT_ITEM_FIELDS}
    out = []
    for name, _, _ in SETTLEMENT_ITEM_FIELDS:
        c = cols[name]
        if name == "model_id":
            c = F.nullif(c, F.lit(0).cast("bigint"))
        elif name == "model_sku":
            c = blank_to_null(c)
        out.append(c.alias(name))
    gmv = F.round(cols["preco_desconto_linha"] - cols["cupom_vendedor"], 2).cast(MONEY)
    named = dict(zip([f[0] for f in SETTLEMENT_ITEM_FIELDS] + ["gmv_item"], out + [gmv.alias("gmv_item")]))
    return [named[n] for n in (only or named)]


def settlement_items(escrow_bronze: DataFrame) -> DataFrame:
    """Lines of each order's newest settlement."""
    latest = latest_settlements(escrow_bronze)
    exploded = latest.select(
        "order_sn", F.posexplode(json_array(F.col("v"), "$.order_income.items")).alias("pos", "item")
    )
    return exploded.select("order_sn", "pos", *settlement_item_columns(F.col("item")))


def latest_by_payload_key(bronze: DataFrame, key_fields: list[tuple[str, str, str]]) -> DataFrame:
    """Newest bronze row per key read from the payload itself (the stored key column is ignored).

    The key column of a bronze log is derived from the payload when it is
    loaded and can disagree with it in a bad load; deduplicating on the
    payload's own fields keeps the views' grain exact either way.
    """
    keyed = bronze.select(*field_columns(parsed("raw_data"), key_fields), "raw_data", *VERSION)
    return latest_per_key(keyed, [k[0] for k in key_fields])


def shop_ads_daily(bronze: DataFrame) -> DataFrame:
    """Newest shop-level ad reading per day, with fifteen typed metrics."""
    latest = latest_by_payload_key(bronze, SHOP_ADS_FIELDS[:1])
    return latest.select(*field_columns(parsed("raw_data"), SHOP_ADS_FIELDS), *VERSION)


def campaign_ads_daily(bronze: DataFrame) -> DataFrame:
    """Newest reading per campaign and day, with three attributes and seventeen metrics."""
    latest = latest_by_payload_key(bronze, CAMPAIGN_ADS_FIELDS[:2])
    return latest.select(*field_columns(parsed("raw_data"), CAMPAIGN_ADS_FIELDS), *VERSION)


def campaign_settings(bronze: DataFrame) -> DataFrame:
    """Newest settings per campaign, with the first advertised item, item count and start time."""
    latest = latest_by_payload_key(bronze, CAMPAIGN_SETTING_FIELDS[:1])
    v = parsed("raw_data")
    items = json_array(v, "$.common_info.item_id_list")
    return latest.select(
        *field_columns(v, CAMPAIGN_SETTING_FIELDS),
        json_text(F.get(items, 0), "$").cast("bigint").alias("item_id"),
        F.array_size(items).alias("qtd_itens"),
        json_value(v, "$.common_info.campaign_duration.start_time", "epoch").alias("inicio"),
        json_value(v, "$.auto_bidding_info.roas_target", "rate").alias("meta_roas"),
        *VERSION,
    )


def campaign_periods(bronze: DataFrame, newest: Column) -> DataFrame:
    """First and last day of each campaign by its newest settings: ``campaign_id, start, end``.

    Days are those of the fixed extraction offset. A campaign without an end, or with a later one, runs to ``newest``;
    one without a start is left out.
    """
    v = parsed("raw_data")
    day = lambda field: local_date(json_value(v, f"$.common_info.campaign_duration.{field}", "epoch"), EXTRACTION_OFFSET)
    ends = json_value(v, "$.common_info.campaign_duration.end_time", "bigint") != 0
    return latest_by_payload_key(bronze, CAMPAIGN_SETTING_FIELDS[:1]).select(
        "campaign_id", day("start_time").alias("start"), F.least(F.when(ends, day("end_time")), newest).alias("end")
    ).filter("campaign_id is not null and start is not null")


def keywords(bronze: DataFrame) -> DataFrame:
    """Typed keyword suggestions, newest row per item, keyword and snapshot.

    The payload is typed first and deduplicated on its own fields: the joined
    bronze key is ignored because a keyword may contain the delimiter.
    """
    return _newest_keyword_rows(_typed_keywords(bronze))


def newest_keywords(bronze: DataFrame) -> DataFrame:
    """``keywords`` of the newest snapshot only; the rows of all others are dropped before any shuffle."""
    typed = _typed_keywords(bronze)
    newest = typed.agg(F.max("data_snapshot")).scalar()
    return _newest_keyword_rows(typed.filter(F.col("data_snapshot") == newest))


def _typed_keywords(bronze: DataFrame) -> DataFrame:
    return bronze.select(*field_columns(parsed("raw_data"), KEYWORD_FIELDS), "raw_data", *VERSION)


def _newest_keyword_rows(typed: DataFrame) -> DataFrame:
    latest = latest_per_key(typed, ["item_id", "palavra", "data_snapshot"])
    return latest.select(*[f[0] for f in KEYWORD_FIELDS], *VERSION)
