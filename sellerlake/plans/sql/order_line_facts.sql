-- Order lines with the cost in force on the order's UTC date, margin, GMV,
-- payout allocated by GMV over the order's lines, after-tax revenue and take rate.
-- Money is rounded half away from zero; the allocation is done in whole cents
-- with integer arithmetic so no floating point enters the rounding.
WITH ord_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) AS rn
    FROM order_detail_raw
),
ord AS (SELECT * FROM ord_ranked WHERE rn = 1),
header AS (
    SELECT order_sn, loaded_at,
        json_extract_string(raw_data, '$.order_status') AS order_status,
        make_timestamp(CAST(json_extract_string(raw_data, '$.create_time') AS BIGINT) * 1000000) AS create_time,
        make_timestamp(CAST(json_extract_string(raw_data, '$.pay_time') AS BIGINT) * 1000000) AS pay_time,
        json_extract_string(raw_data, '$.buyer_username') AS buyer_username
    FROM ord
),
customers AS (
    SELECT order_sn,
        CASE WHEN row_number() OVER (PARTITION BY buyer_username ORDER BY create_time ASC NULLS LAST, order_sn) = 1
             THEN 'Novo' ELSE 'Recorrente' END AS customer_type
    FROM header WHERE buyer_username IS NOT NULL
),
item_rows AS (
    SELECT order_sn, pos, json_extract(raw_data, '$.item_list[' || pos || ']') AS item
    FROM ord, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(raw_data, '$.item_list'), 0) AS BIGINT))) AS pos)
),
items AS (
    SELECT order_sn, pos,
        CAST(json_extract_string(item, '$.item_id') AS BIGINT) AS item_id,
        CAST(json_extract_string(item, '$.model_id') AS BIGINT) AS model_id,
        json_extract_string(item, '$.item_sku') AS item_sku,
        json_extract_string(item, '$.item_name') AS item_name,
        CASE WHEN trim(json_extract_string(item, '$.model_sku'), ' ') <> '' THEN json_extract_string(item, '$.model_sku') END AS model_sku,
        CASE WHEN trim(json_extract_string(item, '$.model_name'), ' ') <> '' THEN json_extract_string(item, '$.model_name') END AS model_name,
        CAST(json_extract_string(item, '$.model_quantity_purchased') AS BIGINT) AS quantity_purchased,
        CAST(json_extract_string(item, '$.model_original_price') AS DECIMAL(18, 2)) AS preco_tabela,
        CAST(json_extract_string(item, '$.model_discounted_price') AS DECIMAL(18, 2)) AS discounted_price
    FROM item_rows
),
lines AS (
    SELECT *, coalesce(model_sku, nullif(item_sku, '')) AS sku_custo FROM items
    QUALIFY row_number() OVER (PARTITION BY order_sn, item_id, model_id ORDER BY pos) = 1
),
esc_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) AS rn
    FROM escrow_raw
),
esc AS (SELECT * FROM esc_ranked WHERE rn = 1),
settlement AS (
    SELECT order_sn,
        CAST(json_extract_string(raw_data, '$.order_income.commission_fee') AS DECIMAL(18, 2)) AS commission_fee,
        CAST(json_extract_string(raw_data, '$.order_income.net_commission_fee') AS DECIMAL(18, 2)) AS net_commission_fee,
        CAST(json_extract_string(raw_data, '$.order_income.escrow_amount') AS DECIMAL(18, 2)) AS escrow_amount,
        CAST(json_extract_string(raw_data, '$.order_income.actual_shipping_fee') AS DECIMAL(18, 2)) AS frete_custo_real,
        CAST(json_extract_string(raw_data, '$.order_income.buyer_paid_shipping_fee') AS DECIMAL(18, 2)) AS frete_pago_comprador,
        CAST(json_extract_string(raw_data, '$.order_income.cost_of_goods_sold') AS DECIMAL(18, 2)) AS valor_pago_produto
    FROM esc
),
s_rows AS (
    SELECT order_sn, pos, json_extract(raw_data, '$.order_income.items[' || pos || ']') AS item
    FROM esc, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(raw_data, '$.order_income.items'), 0) AS BIGINT))) AS pos)
),
s_items AS (
    SELECT order_sn, pos,
        CAST(json_extract_string(item, '$.item_id') AS BIGINT) AS item_id,
        coalesce(nullif(CAST(json_extract_string(item, '$.model_id') AS BIGINT), 0), 0) AS model_key,
        CAST(json_extract_string(item, '$.discounted_price') AS DECIMAL(18, 2)) AS preco_desconto_linha,
        CAST(json_extract_string(item, '$.discount_from_voucher_seller') AS DECIMAL(18, 2)) AS cupom_vendedor,
        CAST(json_extract_string(item, '$.discount_from_voucher_shopee') AS DECIMAL(18, 2)) AS cupom_shopee
    FROM s_rows
    QUALIFY row_number() OVER (PARTITION BY order_sn, item_id, model_key ORDER BY pos) = 1
),
cost_days AS (
    SELECT sku, data_vigencia_inicio, custo_unitario
    FROM product_costs
    WHERE sku IS NOT NULL AND data_vigencia_inicio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, data_vigencia_inicio
                               ORDER BY alterado_em DESC NULLS LAST, custo_unitario DESC NULLS LAST) = 1
),
costs AS (
    SELECT *, lead(data_vigencia_inicio) OVER (PARTITION BY sku ORDER BY data_vigencia_inicio) AS valid_to
    FROM cost_days
),
joined AS (
    SELECT l.*, h.order_status, h.create_time, h.pay_time, h.loaded_at, c.customer_type,
        s.commission_fee, s.net_commission_fee, s.escrow_amount, s.frete_custo_real,
        s.frete_pago_comprador, s.valor_pago_produto,
        si.preco_desconto_linha, si.cupom_vendedor, si.cupom_shopee,
        CAST(si.preco_desconto_linha - si.cupom_vendedor AS DECIMAL(18, 2)) AS gmv_item,
        k.custo_unitario AS cmv_unitario
    FROM lines l
    JOIN header h USING (order_sn)
    LEFT JOIN customers c USING (order_sn)
    LEFT JOIN settlement s USING (order_sn)
    LEFT JOIN s_items si ON si.order_sn = l.order_sn AND si.item_id = l.item_id AND si.model_key = coalesce(l.model_id, 0)
    LEFT JOIN costs k ON k.sku = l.sku_custo AND CAST(h.create_time AS DATE) >= k.data_vigencia_inicio
        AND (k.valid_to IS NULL OR CAST(h.create_time AS DATE) < k.valid_to)
),
shares AS (
    SELECT *,
        CAST(escrow_amount * 100 AS HUGEINT) * CAST(gmv_item * 100 AS HUGEINT) AS num,
        CAST(sum(gmv_item) OVER (PARTITION BY order_sn) * 100 AS HUGEINT) AS den
    FROM joined
),
allocated AS (
    SELECT *,
        CASE WHEN den <> 0 AND num IS NOT NULL THEN
            CAST(sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den))) AS DECIMAL(38, 0)) / 100
        END AS rb
    FROM shares
)
SELECT 'shopee' AS canal, order_sn, item_id, model_id, order_status, create_time, pay_time, customer_type,
    item_sku, sku_custo, item_name, model_name, quantity_purchased, preco_tabela, discounted_price,
    cmv_unitario,
    CAST(round(discounted_price * quantity_purchased, 2) AS DECIMAL(18, 2)) AS receita_item,
    CAST(round(cmv_unitario * quantity_purchased, 2) AS DECIMAL(18, 2)) AS cmv_total,
    CAST(round((discounted_price - cmv_unitario) * quantity_purchased, 2) AS DECIMAL(18, 2)) AS margem_item,
    preco_desconto_linha, cupom_vendedor, cupom_shopee, gmv_item,
    CAST(rb AS DECIMAL(18, 2)) AS receita_bruta,
    CAST(round(gmv_item * 0.94, 2) AS DECIMAL(18, 2)) AS receita_liquida,
    CAST(CASE WHEN escrow_amount = 0 THEN 1
              WHEN gmv_item <> 0 THEN round(1 - CAST(rb AS DECIMAL(18, 2)) / gmv_item, 4) END AS DECIMAL(20, 9)) AS comissao_shopee,
    commission_fee, net_commission_fee, frete_custo_real, frete_pago_comprador, valor_pago_produto, escrow_amount,
    loaded_at
FROM allocated
