SELECT source, total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows FROM (
    SELECT 'customers' AS source, (SELECT count(*) FROM customers) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products),
           (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, sub_category, price_per_product, state FROM products))
    UNION ALL
    SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM raw_order_lines)
)
