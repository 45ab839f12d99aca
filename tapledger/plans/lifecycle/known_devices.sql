WITH cached AS (SELECT * FROM (${cached_states}) WHERE readable),
launches AS (
    SELECT device_key, max(ts) AS last_launch_ts FROM (${device_log_rows}) WHERE log_kind = 'launch' GROUP BY 1
)
SELECT device_key, 'cache' AS found_in, active_ts, last_launch_ts, plan_id, channel_id FROM cached
UNION ALL
SELECT device_key, 'logs', ts, last_launch_ts, plan_id, channel_id
FROM (${logged_activations}) LEFT JOIN launches USING (device_key) ANTI JOIN cached USING (device_key)
