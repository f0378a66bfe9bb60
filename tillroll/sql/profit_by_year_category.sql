SELECT year, category, CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit
FROM profit_summary
GROUP BY year, category
ORDER BY year NULLS FIRST, category NULLS FIRST
