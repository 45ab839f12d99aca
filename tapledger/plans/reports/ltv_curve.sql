WITH sizes AS (SELECT * RENAME (stat_date AS active_date) FROM (${cohort_sizes})),
days AS (
    SELECT app_id, plan_id, active_date, pay_days, coalesce(sum(pay_amount), 0) AS amount FROM pay_stats GROUP BY ALL
)
SELECT app_id, plan_id, active_date, pay_days, amount::DECIMAL(18, 2) AS day_amount,
    (sum(amount) OVER (PARTITION BY app_id, plan_id, active_date ORDER BY pay_days))::DECIMAL(18,
    2) AS cumulative_amount,
    coalesce(size, 0)::BIGINT AS cohort_size, cumulative_amount::DOUBLE / nullif(cohort_size, 0) AS ltv
FROM days LEFT JOIN sizes USING (app_id, plan_id, active_date)
