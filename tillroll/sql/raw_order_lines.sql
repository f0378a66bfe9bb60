SELECT * FROM raw_order_lines
