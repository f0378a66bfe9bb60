SELECT order_date, CAST(count(*) AS BIGINT) AS lines
FROM dated_lines
WHERE order_date IS NOT NULL AND order_day IS NULL
GROUP BY order_date
