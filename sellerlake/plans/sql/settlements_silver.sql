-- Latest order-level settlement amounts per order.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC
    ) AS rn
    FROM escrow_raw
)
SELECT
    order_sn,
    CAST(json_extract_string(raw_data, '$.order_income.commission_fee') AS DECIMAL(18, 2)) AS commission_fee,
    CAST(json_extract_string(raw_data, '$.order_income.net_commission_fee') AS DECIMAL(18, 2)) AS net_commission_fee,
    CAST(json_extract_string(raw_data, '$.order_income.escrow_amount') AS DECIMAL(18, 2)) AS escrow_amount,
    CAST(json_extract_string(raw_data, '$.order_income.actual_shipping_fee') AS DECIMAL(18, 2)) AS frete_custo_real,
    CAST(json_extract_string(raw_data, '$.order_income.buyer_paid_shipping_fee') AS DECIMAL(18, 2)) AS frete_pago_comprador,
    CAST(json_extract_string(raw_data, '$.order_income.cost_of_goods_sold') AS DECIMAL(18, 2)) AS valor_pago_produto,
    extraction_date
FROM ranked
WHERE rn = 1
