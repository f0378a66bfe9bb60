SELECT CAST(row_number() OVER (ORDER BY total_profit DESC NULLS LAST, customer_name NULLS FIRST) AS INTEGER) AS rank,
       customer_name, total_sub_categories, total_profit
FROM profit_by_customer
ORDER BY rank
LIMIT 10
