WITH orders AS (
    SELECT buyer_username, CAST(date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', CAST(create_time AS TIMESTAMP)))) AS DATE) AS month
    FROM {{orders_silver}}
    WHERE buyer_username IS NOT NULL AND create_time IS NOT NULL
),
buyers AS (
    SELECT buyer_username, min(month) AS coorte FROM orders GROUP BY buyer_username
)
SELECT coorte, CAST(date_diff('month', coorte, month) AS INTEGER) AS meses, count(DISTINCT buyer_username) AS compradores,
       (SELECT count(*) FROM buyers b WHERE b.coorte = buyers.coorte) AS tamanho
FROM orders JOIN buyers USING (buyer_username)
GROUP BY coorte, month
