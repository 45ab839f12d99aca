WITH increments AS (
    SELECT app_id, plan_id, day AS stat_date, first(channel_id ORDER BY ts, event_id) AS first_channel,
        count(*) FILTER (kind = 'launch') AS launch_delta, count(*) FILTER (is_new = 1) AS active_delta,
        count(*) FILTER (kind = 'reg') AS reg_delta
    FROM (${accepted_messages})
    WHERE kind != 'pay'
    GROUP BY ALL
), stored AS (SELECT DISTINCT app_id, plan_id, stat_date, true AS is_stored FROM base_stats)
SELECT app_id, plan_id, stat_date, CASE WHEN is_stored THEN 'update' ELSE 'insert' END AS change_type,
    CASE WHEN is_stored IS NULL THEN first_channel END AS channel_id, launch_delta, active_delta, reg_delta
FROM increments LEFT JOIN stored USING (app_id, plan_id, stat_date)
