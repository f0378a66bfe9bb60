SELECT * FROM profit_by_customer
ORDER BY total_profit DESC NULLS LAST, customer_name NULLS FIRST
