SELECT customer_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_ids
FROM raw_customers
WHERE customer_id IS NOT NULL
GROUP BY customer_name
HAVING count(DISTINCT customer_id) > 1
