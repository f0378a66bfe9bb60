SELECT dimension, key_value, dimension_rows,
       CAST(coalesce(order_lines, 0) AS BIGINT) AS order_lines,
       CAST(coalesce(order_lines, 0) * (dimension_rows - 1) AS BIGINT) AS extra_rows
FROM (
    SELECT 'customers' AS dimension, k.customer_id AS key_value, k.n AS dimension_rows,
           (SELECT count(*) FROM raw_order_lines l WHERE l.customer_id = k.customer_id) AS order_lines
    FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS n FROM raw_customers WHERE customer_id IS NOT NULL
          GROUP BY customer_id HAVING count(*) > 1) k
    UNION ALL
    SELECT 'products', k.product_id, k.n,
           (SELECT count(*) FROM raw_order_lines l WHERE l.product_id = k.product_id)
    FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS n FROM raw_products WHERE product_id IS NOT NULL
          GROUP BY product_id HAVING count(*) > 1) k
)
