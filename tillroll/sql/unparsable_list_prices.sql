SELECT price_per_product, CAST(count(*) AS BIGINT) AS products
FROM priced_products
WHERE price_per_product IS NOT NULL AND list_price IS NULL
GROUP BY price_per_product
