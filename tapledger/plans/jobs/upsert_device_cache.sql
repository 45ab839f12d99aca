WITH written AS (
    SELECT device_key AS cache_key, json_object(
        'activetime', strftime(active_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
        'launchtime', strftime(greatest(max(ts), max(last_launch_ts)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
        'planid', plan_id, 'channelid', channel_id
    )::VARCHAR AS new_value
    FROM (${accepted_messages})
    WHERE kind = 'launch'
    GROUP BY device_key, active_ts, plan_id, channel_id
)
SELECT cache_key, new_value AS cache_value,
    CASE WHEN cache_key IN (SELECT cache_key FROM device_cache) THEN 'updated' ELSE 'inserted' END AS outcome
FROM written
UNION ALL
SELECT cache_key, cache_value, 'kept' FROM device_cache ANTI JOIN written USING (cache_key)
