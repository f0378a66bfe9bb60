, baskets AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
held AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       ha.orders AS orders_a, hb.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(ha.orders AS DOUBLE) * hb.orders) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN held ha ON ha.product_id = a.product_id
JOIN held hb ON hb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ha.orders, hb.orders
