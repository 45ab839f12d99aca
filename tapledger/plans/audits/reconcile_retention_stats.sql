WITH stored AS (
    SELECT app_id, plan_id, active_day, retention_days, sum(retention_count) AS devices
    FROM retention_stats GROUP BY ALL
), logged AS (
    SELECT a.appid AS app_id, a.plan_id, a.day AS active_day, (l.day - a.day + 1)::INT AS retention_days,
        count(DISTINCT device_key) AS devices
    FROM (${logged_activations}) AS a JOIN (${device_log_rows}) AS l USING (device_key)
    WHERE l.log_kind = 'launch' AND l.day > a.day
    GROUP BY ALL
)
SELECT app_id, plan_id, active_day, retention_days,
    coalesce(s.devices, 0)::BIGINT AS stored_count, coalesce(l.devices, 0) AS logged_count
FROM stored AS s FULL JOIN logged AS l USING (app_id, plan_id, active_day, retention_days)
WHERE stored_count != logged_count
