-- Raw and enriched layers in the direct join-then-aggregate form, shared by
-- every reference query in this folder. DuckDB dialect, over the source
-- tables customers, products and order_lines.
WITH
raw_customers AS (
    SELECT customer_id,
           trim(regexp_replace(regexp_replace(coalesce(customer_name, 'Unknown'),
                '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS customer_name,
           email, phone, address, segment, country, city, state, postal_code, region
    FROM customers
),
raw_products AS (
    SELECT DISTINCT product_id, product_name, category, sub_category, price_per_product, state FROM products
),
raw_order_lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, price FROM order_lines
),
priced_products AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(price_per_product, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(price_per_product, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(18,2))
           END AS list_price
    FROM raw_products
),
dated_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE)
           END AS order_day,
           TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS rounded_price
    FROM raw_order_lines
),
enriched_orders AS (
    SELECT l.order_id, l.order_day AS order_date, l.quantity, l.rounded_price AS price,
           c.customer_name, c.country,
           coalesce(p.category, 'Unknown') AS category,
           coalesce(p.sub_category, 'Unknown-sub-category') AS sub_category,
           CAST(l.rounded_price * l.quantity AS DECIMAL(38,2)) AS profit
    FROM dated_lines l
    LEFT JOIN raw_customers c ON l.customer_id = c.customer_id
    LEFT JOIN raw_products p ON l.product_id = p.product_id
),
profit_summary AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, category, sub_category, customer_name,
           CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit
    FROM enriched_orders
    GROUP BY ALL
),
profit_by_customer AS (
    SELECT customer_name, CAST(count(DISTINCT sub_category) AS BIGINT) AS total_sub_categories,
           CAST(round(sum(total_profit), 2) AS DECIMAL(38,2)) AS total_profit
    FROM profit_summary
    GROUP BY customer_name
)
