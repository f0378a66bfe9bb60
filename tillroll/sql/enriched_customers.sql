SELECT c.customer_id, c.customer_name, c.email, c.phone, c.address, c.segment, c.country, c.city, c.state,
       c.postal_code, c.region,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity * p.list_price) AS DECIMAL(38,2)) AS total_spent,
       max(l.order_day) AS last_order_date
FROM raw_customers c
LEFT JOIN dated_lines l ON c.customer_id = l.customer_id
LEFT JOIN priced_products p ON l.product_id = p.product_id
GROUP BY c.customer_id, c.customer_name, c.email, c.phone, c.address, c.segment, c.country, c.city, c.state,
         c.postal_code, c.region
