SELECT 'customers' AS source, customer_id AS key_value, CAST(count(*) AS BIGINT) AS bad_rows
FROM customers
WHERE customer_id IS NOT NULL
  AND (customer_name IS NULL OR email IS NULL OR phone IS NULL OR address IS NULL)
GROUP BY customer_id
UNION ALL
SELECT 'products', product_id, CAST(count(*) AS BIGINT)
FROM products
WHERE product_id IS NOT NULL
  AND (product_name IS NULL OR category IS NULL OR sub_category IS NULL OR price_per_product IS NULL)
GROUP BY product_id
UNION ALL
SELECT 'order_lines', order_id, CAST(count(*) AS BIGINT)
FROM order_lines
WHERE order_id IS NOT NULL
  AND (customer_id IS NULL OR product_id IS NULL OR order_date IS NULL OR quantity IS NULL)
GROUP BY order_id
