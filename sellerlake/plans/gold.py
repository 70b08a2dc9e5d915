"""The four report tables, rebuilt in full on every run.

``order_line_facts`` is the flagship: each order line with the unit cost in
force on the order's UTC date, margins, GMV from the settlement, the order's
payout allocated over its lines by GMV, after-tax revenue and the platform's
take rate. Its plan is laid out so the order number is shuffled once:

1. the newest order versions are chosen (one exchange on ``order_sn``) and the
   header and lines are read from the same payload, so no header join is needed;
2. the newest settlement per order is joined on ``order_sn`` as one row holding
   its header and its item array; the matching settlement line is picked from
   that array (item, and variant with NULL equal to 0), so settlement lines are
   never exploded and re-shuffled on a composite key;
3. the payout allocation runs as a window on ``order_sn`` over rows that are
   already co-located by that join;
4. only then are rows shuffled (or broadcast, when adaptive execution measures
   the cost history as small) for the as-of cost join on the SKU.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.json import field_columns, json_array, json_value
from sellerlake.operators.allocate import allocate
from sellerlake.operators.asof import asof_join
from sellerlake.operators.dedup import top_per_key
from sellerlake.plans import silver
from sellerlake.types import MONEY, RATE

DEFAULT_CHANNEL = "shopee"
DEFAULT_TAX_RATE = Decimal("0.06")

ORDER_LINE_COLUMNS = [
    "canal", "order_sn", "item_id", "model_id", "order_status", "create_time", "pay_time",
    "customer_type", "item_sku", "sku_custo", "item_name", "model_name", "quantity_purchased",
    "preco_tabela", "discounted_price", "cmv_unitario", "receita_item", "cmv_total", "margem_item",
    "preco_desconto_linha", "cupom_vendedor", "cupom_shopee", "gmv_item", "receita_bruta",
    "receita_liquida", "comissao_shopee", "commission_fee", "net_commission_fee",
    "frete_custo_real", "frete_pago_comprador", "valor_pago_produto", "escrow_amount", "loaded_at",
]

# Same-day cost corrections: the later change wins, then the higher cost.
def cost_tiebreak() -> list[Column]:
    return [F.col("alterado_em").desc_nulls_last(), F.col("custo_unitario").desc_nulls_last()]


def _money(c: Column) -> Column:
    return F.round(c, 2).cast(MONEY)


def settlement_per_order(escrow_bronze: DataFrame) -> DataFrame:
    """One row per order: newest settlement header fields and its line array."""
    latest = silver.latest_settlements(escrow_bronze)
    v = F.col("v")
    return latest.select(
        "order_sn",
        *field_columns(v, silver.SETTLEMENT_FIELDS),
        json_array(v, "$.order_income.items").alias("__settlement_items"),
    )


def _matching_settlement_line(items: Column, item_id: Column, model_id: Column) -> Column:
    """The lowest-position settlement line with this item and variant (NULL variant equals 0)."""
    key = F.coalesce(model_id, F.lit(0).cast("bigint"))
    matches = F.filter(
        items,
        lambda x: (json_value(x, "$.item_id", "bigint") == item_id)
        & (F.coalesce(F.nullif(json_value(x, "$.model_id", "bigint"), F.lit(0).cast("bigint")), F.lit(0).cast("bigint")) == key),
    )
    return F.get(matches, 0)


def first_orders(orders: DataFrame) -> DataFrame:
    """The ``order_sn`` of each buyer's first order, by creation time (unknown last) and order number."""
    first = F.min(F.struct(F.col("create_time").isNull().alias("undated"), "create_time", "order_sn"))
    named = orders.filter(F.col("buyer_username").isNotNull())
    return named.groupBy("buyer_username").agg(first.alias("first")).select(
        F.col("first.order_sn").alias("order_sn"), F.lit(True).alias("__first")
    )


def order_line_facts(
    order_bronze: DataFrame,
    escrow_bronze: DataFrame,
    costs: DataFrame,
    channel: str = DEFAULT_CHANNEL,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    sort: bool = True,
    customers: bool = True,
) -> DataFrame:
    """Each order line with cost at the time, margin, GMV, allocated payout and take rate.

    Lines come from each order's newest version; a repeated item and variant
    within one order keeps only its first line (quantities are not summed).
    Unsettled lines and lines without a cost survive with NULLs. ``sort``
    orders the result by creation time, order number and SKU for display.
    Without ``customers``, ``customer_type`` is left out, and with it the search
    for each buyer's first order.
    """
    latest = silver.latest_orders(order_bronze)
    header = ["order_status", "create_time", "pay_time", "buyer_username"]
    lines = silver.order_items_from_latest(latest, header=header)
    lines = top_per_key(lines, ["order_sn", "item_id", "model_id"], [F.col("pos").asc()])

    if customers:
        lines = lines.join(first_orders(silver.orders_from_latest(latest)), "order_sn", "left")
    joined = lines.join(settlement_per_order(escrow_bronze), "order_sn", "left")
    line = _matching_settlement_line(F.col("__settlement_items"), F.col("item_id"), F.col("model_id"))
    sl = silver.settlement_item_columns(
        line, only=("preco_desconto_linha", "cupom_vendedor", "cupom_shopee", "gmv_item")
    )
    with_gmv = joined.select(*[c for c in joined.columns if c != "__settlement_items"], *sl)

    allocated = allocate(with_gmv, ["order_sn"], "escrow_amount", "gmv_item", "receita_bruta")

    costed = asof_join(
        allocated,
        costs,
        fact_key=F.col("sku_custo"),
        fact_at=F.to_date(F.col("create_time")),
        key="sku",
        effective_from="data_vigencia_inicio",
        tiebreak=cost_tiebreak(),
        select=["custo_unitario"],
    )

    qty = F.col("quantity_purchased").cast("decimal(20,0)")
    price = F.col("discounted_price")
    cost = F.col("custo_unitario")
    gmv = F.col("gmv_item")
    factor = F.lit(Decimal(1) - tax_rate)
    returning = F.when(F.col("buyer_username").isNotNull(), "Recorrente")
    customer_type = [F.when(F.col("__first"), "Novo").otherwise(returning).alias("customer_type")] if customers else []
    out = costed.select(
        F.lit(channel).alias("canal"),
        "order_sn", "item_id", "model_id", "order_status", "create_time", "pay_time",
        *customer_type,
        "item_sku", "sku_custo", "item_name", "model_name", "quantity_purchased",
        "preco_tabela", "discounted_price",
        cost.alias("cmv_unitario"),
        _money(price * qty).alias("receita_item"),
        _money(cost * qty).alias("cmv_total"),
        _money((price - cost) * qty).alias("margem_item"),
        "preco_desconto_linha", "cupom_vendedor", "cupom_shopee", "gmv_item", "receita_bruta",
        _money(gmv * factor).alias("receita_liquida"),
        F.when(F.col("escrow_amount") == 0, F.lit(1))
        .otherwise(F.round(F.lit(1) - F.try_divide(F.col("receita_bruta"), F.nullif(gmv, F.lit(0))), 4))
        .cast(RATE)
        .alias("comissao_shopee"),
        "commission_fee", "net_commission_fee", "frete_custo_real", "frete_pago_comprador",
        "valor_pago_produto", "escrow_amount", "loaded_at",
    )
    if sort:
        out = out.orderBy(
            F.col("create_time").asc_nulls_first(), F.col("order_sn").asc_nulls_first(),
            F.col("item_sku").asc_nulls_first(),
        )
    return out


AD_FACT_COLUMNS = [
    "canal", "campaign_id", "data", "nome_anuncio", "tipo_anuncio", "posicionamento",
    "item_id", "qtd_itens", "status_campanha", "orcamento_campanha", "meta_roas",
    "impressoes", "cliques", "ctr", "gasto", "custo_por_clique", "custo_por_conversao_direta",
    "pedidos_diretos", "gmv_direto", "roi_direto", "cir_direto", "pedidos_amplos", "gmv_amplo",
    "roi_amplo", "cir_amplo", "valor_pedidos_diretos", "valor_pedidos_amplos", "taxa_conversao",
    "loaded_at",
]


def ad_facts(campaign_daily: DataFrame, settings: DataFrame, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Campaign-days with the campaign's current settings; spend is kept without settings.

    Name, type and placement come from the performance side. The settings side
    has one row per campaign, so adaptive execution broadcasts it whenever its
    measured size allows.
    """
    s = settings.select(
        F.col("campaign_id").alias("__cid"),
        F.col("item_id"), F.col("qtd_itens"),
        F.col("status").alias("status_campanha"),
        F.col("orcamento").alias("orcamento_campanha"),
        F.col("meta_roas"),
    )
    joined = campaign_daily.join(s, campaign_daily["campaign_id"] == s["__cid"], "left")
    return joined.select(F.lit(channel).alias("canal"), *[c for c in AD_FACT_COLUMNS[1:]])


KEYWORD_TREND_COLUMNS = [
    "canal", "item_id", "palavra", "data_snapshot", "volume_busca", "qualidade", "lance_sugerido",
    "no_catalogo", "volume_anterior", "variacao_absoluta", "variacao_pct", "posicao_no_item",
    "loaded_at",
]


def keyword_trends(keywords_df: DataFrame, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Keyword snapshots with the previous volume, its change, and rank within the item."""
    from sellerlake.operators.windows import change_from_previous, rank_within

    with_change = change_from_previous(
        keywords_df, ["item_id", "palavra"], "data_snapshot", "volume_busca",
        previous="volume_anterior", delta="variacao_absoluta", percent="variacao_pct",
    )
    ranked = rank_within(
        with_change, ["item_id", "data_snapshot"],
        [F.col("volume_busca").desc_nulls_last(), F.col("palavra").asc()],
        "posicao_no_item",
    )
    return ranked.select(F.lit(channel).alias("canal"), *KEYWORD_TREND_COLUMNS[1:])


def operating_expenses(sheet: DataFrame) -> DataFrame:
    """Monthly expenses with month and amount present; blank notes become NULL.

    Nothing is carried forward, merged or allocated, and repeated rows stay.
    """
    kept = sheet.filter(F.col("competencia").isNotNull() & F.col("valor").isNotNull())
    return kept.select(
        F.col("competencia").cast("date").alias("competencia"),
        F.col("valor").cast(MONEY).alias("valor"),
        "canal", "categoria", "descricao",
        F.when(F.trim(F.col("observacao")) != "", F.col("observacao")).alias("observacao"),
    )
