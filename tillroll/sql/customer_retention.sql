, months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_day) AS DATE) AS month
    FROM dated_lines
    WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id
)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM months m
JOIN cohorts c ON m.customer_id = c.customer_id
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month) s ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, m.month, s.cohort_size
