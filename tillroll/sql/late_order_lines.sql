SELECT source_file, CAST(date_trunc('month', order_day) AS DATE) AS order_month, count(*) AS lines,
       CAST(sum(CASE WHEN order_day IS NOT NULL THEN CAST(coalesce(CAST(loaded_at AS DATE) - order_day >= 30, false) AS INTEGER) END) AS BIGINT) AS late_lines,
       late_lines / count(*) AS late_share
FROM (
    SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_day
    FROM order_lines
)
GROUP BY ALL
