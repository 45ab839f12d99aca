WITH payers AS (
    SELECT appid, device_key, first(plan_id ORDER BY ts, log_id) AS plan_id, count(*) AS pay_count,
        sum(amount)::DECIMAL(18, 2) AS revenue
    FROM (${device_log_rows}) WHERE log_kind = 'pay'
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT appid, (row_number() OVER (PARTITION BY appid ORDER BY revenue DESC, device_key))::INT AS payer_rank,
    device_key, plan_id, pay_count, revenue,
    revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY appid))::DOUBLE AS revenue_share
FROM payers
QUALIFY payer_rank <= 10
