SELECT 'customers' AS source, customer_id AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'products', product_id, CAST(count(*) AS BIGINT)
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines', order_id, CAST(count(*) AS BIGINT)
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
