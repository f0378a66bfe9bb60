SELECT source, column_name, CAST(position AS INTEGER) AS position, CAST(null_count AS BIGINT) AS null_count FROM (
    SELECT 'customers' AS source, 'customer_id' AS column_name, 1 AS position, count(*) - count(customer_id) AS null_count FROM customers
    UNION ALL SELECT 'customers', 'customer_name', 2, count(*) - count(customer_name) FROM customers
    UNION ALL SELECT 'customers', 'email', 3, count(*) - count(email) FROM customers
    UNION ALL SELECT 'customers', 'phone', 4, count(*) - count(phone) FROM customers
    UNION ALL SELECT 'customers', 'address', 5, count(*) - count(address) FROM customers
    UNION ALL SELECT 'products', 'product_id', 1, count(*) - count(product_id) FROM products
    UNION ALL SELECT 'products', 'product_name', 2, count(*) - count(product_name) FROM products
    UNION ALL SELECT 'products', 'category', 3, count(*) - count(category) FROM products
    UNION ALL SELECT 'products', 'sub_category', 4, count(*) - count(sub_category) FROM products
    UNION ALL SELECT 'products', 'price_per_product', 5, count(*) - count(price_per_product) FROM products
    UNION ALL SELECT 'order_lines', 'order_id', 1, count(*) - count(order_id) FROM order_lines
    UNION ALL SELECT 'order_lines', 'customer_id', 2, count(*) - count(customer_id) FROM order_lines
    UNION ALL SELECT 'order_lines', 'product_id', 3, count(*) - count(product_id) FROM order_lines
    UNION ALL SELECT 'order_lines', 'order_date', 4, count(*) - count(order_date) FROM order_lines
    UNION ALL SELECT 'order_lines', 'quantity', 5, count(*) - count(quantity) FROM order_lines
)
