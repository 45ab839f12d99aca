WITH activity AS (
    SELECT *, min(day) FILTER (amount > 0) OVER (PARTITION BY device_key) AS first_paid
    FROM (${device_log_rows}) WHERE log_kind IN ('launch', 'pay')
)
SELECT appid, day AS activity_date, count(DISTINCT device_key) FILTER (log_kind = 'launch') AS active_count,
    count(DISTINCT device_key) FILTER (amount > 0) AS payer_count,
    count(DISTINCT device_key) FILTER (day = first_paid) AS first_payer_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
    revenue::DOUBLE / nullif(active_count, 0) AS revenue_per_active,
    revenue::DOUBLE / nullif(payer_count, 0) AS revenue_per_payer
FROM activity
GROUP BY appid, day
