SELECT * FROM raw_customers WHERE customer_name = 'Unknown'
