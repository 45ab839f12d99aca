WITH sizes AS (SELECT * RENAME (stat_date AS active_day) FROM (${cohort_sizes}))
SELECT app_id, plan_id, active_day, retention_days, sum(retention_count)::BIGINT AS retained,
    coalesce(max(size), 0)::BIGINT AS cohort_size, retained / nullif(cohort_size, 0) AS retention_rate
FROM retention_stats LEFT JOIN sizes USING (app_id, plan_id, active_day)
GROUP BY app_id, plan_id, active_day, retention_days
