SELECT customer_name, year, CAST(round(sum(total_profit), 2) AS DECIMAL(38,2)) AS total_profit
FROM profit_summary
GROUP BY customer_name, year
ORDER BY customer_name NULLS FIRST, year NULLS FIRST
