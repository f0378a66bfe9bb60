SELECT year, CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit
FROM profit_summary
GROUP BY year
ORDER BY year NULLS FIRST
