SELECT * FROM (
    SELECT l.*,
           (l.customer_id IS NOT NULL AND l.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS unknown_customer,
           (l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS unknown_product
    FROM raw_order_lines l
)
WHERE unknown_customer OR unknown_product
