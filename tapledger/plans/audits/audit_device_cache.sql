WITH launches AS (SELECT device_key, max(ts) AS latest FROM (${device_log_rows}) WHERE log_kind = 'launch' GROUP BY 1)
SELECT device_key, CASE
        WHEN readable IS NULL THEN 'not_cached'
        WHEN NOT readable THEN 'unreadable'
        WHEN a.ts IS NULL THEN 'not_logged'
        WHEN (epoch(active_ts), c.plan_id, c.channel_id) != (floor(epoch(a.ts)), a.plan_id, a.channel_id)
            THEN 'activation_differs'
        WHEN latest IS NULL OR epoch(last_launch_ts) != floor(epoch(latest)) THEN 'launch_differs'
    END AS problem,
    CASE WHEN readable THEN last_launch_ts END AS cached_launch_ts, latest AS logged_launch_ts
FROM (${cached_states}) AS c FULL JOIN (${logged_activations}) AS a USING (device_key)
LEFT JOIN launches USING (device_key)
WHERE problem IS NOT NULL
