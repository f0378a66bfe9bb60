SELECT l.order_id, l.customer_id, l.product_id, l.order_date, l.quantity, l.price, u.usual_quantity,
       CAST(l.rounded_price * l.quantity AS DECIMAL(38,2)) AS profit
FROM dated_lines l
JOIN (SELECT product_id, median(quantity) AS usual_quantity FROM raw_order_lines GROUP BY product_id) u ON l.product_id = u.product_id
WHERE u.usual_quantity > 0 AND l.quantity >= 20 * u.usual_quantity
