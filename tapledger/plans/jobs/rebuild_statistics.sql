WITH once AS (
    SELECT * EXCLUDE (log_id), min(log_id) AS log_id FROM (${all_log_rows}) GROUP BY ALL
), logged AS (${logged_activations}),
cohorts AS (
    SELECT device_key, ts, plan_id FROM logged
    UNION ALL
    SELECT device_key, active_ts, plan_id FROM (${known_devices}) ANTI JOIN logged USING (device_key)
), lives AS (
    SELECT e.appid, a.plan_id, device_key, e.log_kind, (a.ts AT TIME ZONE 'UTC')::DATE AS cohort, e.day, e.amount
    FROM cohorts AS a JOIN once AS e USING (device_key)
    WHERE e.ts >= a.ts
), counted AS (
    SELECT 'base' AS statistic, appid, plan_id, day AS cohort, day, (log_kind = 'launch')::INT AS launch_count,
        (log_kind = 'active')::INT AS active_count, (log_kind = 'reg')::INT AS reg_count
    FROM once
    WHERE log_kind IN ('launch', 'reg')
        OR log_kind = 'active'
        AND (device_key IS NULL OR (device_key, log_id) IN (SELECT (device_key, log_id) FROM logged))
    UNION ALL BY NAME
    SELECT DISTINCT 'retention' AS statistic, appid, plan_id, cohort, day, device_key, 1 AS retention_count
    FROM lives WHERE log_kind = 'launch' AND day > cohort
    UNION ALL BY NAME
    SELECT 'pay' AS statistic, appid, plan_id, cohort, day, 1 AS pay_count, amount AS pay_amount
    FROM lives WHERE log_kind = 'pay'
), stored AS (
    SELECT 'base' AS statistic, stat_date AS cohort, stat_date AS day, * FROM base_stats
    UNION ALL BY NAME
    SELECT 'retention' AS statistic, active_day AS cohort, active_day + retention_days - 1 AS day, *
    FROM retention_stats
    UNION ALL BY NAME
    SELECT 'pay' AS statistic, active_date AS cohort, active_date + pay_days - 1 AS day, * FROM pay_stats
), older AS (
    FROM stored WHERE NOT coalesce(cohort >= (SELECT min(day) FROM once WHERE log_kind = 'active'), false)
), chosen AS (
    FROM older
    UNION ALL BY NAME
    FROM (SELECT * RENAME (appid AS app_id) FROM counted)
    ANTI JOIN older USING (statistic, app_id, plan_id, cohort, day)
    UNION ALL BY NAME
    SELECT app_id, plan_id, day FROM stored
)
SELECT app_id, plan_id, day AS stat_date,
    coalesce(sum(launch_count), 0)::BIGINT AS launch_count, coalesce(sum(active_count), 0)::BIGINT AS active_count,
    coalesce(sum(reg_count), 0)::BIGINT AS reg_count, coalesce(sum(retention_count), 0)::BIGINT AS retention_count,
    coalesce(sum(pay_count), 0)::BIGINT AS pay_count, coalesce(sum(pay_amount), 0)::DECIMAL(18, 2) AS pay_amount
FROM chosen
GROUP BY app_id, plan_id, day
