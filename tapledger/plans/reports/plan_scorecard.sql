WITH plans AS (
    SELECT app_id, plan_id, coalesce(sum(active_count), 0)::BIGINT AS activations FROM base_stats GROUP BY ALL
),
earned AS (SELECT app_id, plan_id, sum(pay_amount) AS total FROM pay_stats GROUP BY ALL),
mature AS (
    SELECT *, stat_date AS active_day, stat_date AS active_date FROM (${cohort_sizes})
    WHERE size > 0 AND stat_date <= (SELECT max(stat_date) FROM base_stats) - 6
), sizes AS (SELECT app_id, plan_id, sum(size) AS devices FROM mature GROUP BY ALL),
returns AS (
    SELECT app_id, plan_id, sum(retention_count) FILTER (retention_days = 2) AS day2,
        sum(retention_count) FILTER (retention_days = 7) AS day7
    FROM retention_stats SEMI JOIN mature USING (app_id, plan_id, active_day)
    GROUP BY ALL
), first_week AS (
    SELECT app_id, plan_id, sum(pay_amount) AS early
    FROM pay_stats SEMI JOIN mature USING (app_id, plan_id, active_date)
    WHERE pay_days BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT app_id, plan_id, activations, coalesce(total, 0)::DECIMAL(18, 2) AS revenue,
    coalesce(devices, 0)::BIGINT AS mature_activations, coalesce(day2, 0) / devices AS day2_retention,
    coalesce(day7, 0) / devices AS day7_retention, coalesce(early, 0)::DOUBLE / devices AS ltv7,
    (rank() OVER (PARTITION BY app_id ORDER BY coalesce(total, 0) DESC))::INT AS revenue_rank
FROM plans LEFT JOIN earned USING (app_id, plan_id) LEFT JOIN sizes USING (app_id, plan_id)
LEFT JOIN returns USING (app_id, plan_id) LEFT JOIN first_week USING (app_id, plan_id)
