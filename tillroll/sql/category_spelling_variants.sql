SELECT field, text, normalized, products,
       (SELECT count(*) FROM raw_order_lines l
        WHERE l.product_id IN (SELECT product_id FROM raw_products p WHERE CASE field WHEN 'category' THEN p.category ELSE p.sub_category END = text)) AS lines
FROM (
    SELECT field, text, lower(regexp_replace(text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS normalized,
           count(DISTINCT product_id) AS products
    FROM (SELECT 'category' AS field, category AS text, product_id FROM raw_products
          UNION ALL SELECT 'sub_category', sub_category, product_id FROM raw_products)
    WHERE text IS NOT NULL
    GROUP BY field, text
)
QUALIFY count(*) OVER (PARTITION BY field, normalized) > 1
