SELECT p.product_id, p.category, p.sub_category, p.product_name, p.state, p.price_per_product,
       CAST(sum(l.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(l.quantity * coalesce(p.list_price, 0)) AS DECIMAL(38,2)) AS total_revenue
FROM priced_products p
LEFT JOIN raw_order_lines l ON p.product_id = l.product_id
GROUP BY p.product_id, p.category, p.sub_category, p.product_name, p.state, p.price_per_product
