SELECT customer_id, min(order_day) AS first_order_date, max(order_day) AS last_order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(CAST(rounded_price * quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS gross_sales
FROM dated_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY gross_sales DESC NULLS LAST, customer_id
