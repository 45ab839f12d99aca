SELECT device_key AS cache_key,
    json_object(
        'activetime', strftime(active_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
        'launchtime', strftime(greatest(active_ts, last_launch_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
        'planid', plan_id, 'channelid', channel_id
    )::VARCHAR AS cache_value,
    CASE WHEN device_key IN (SELECT cache_key FROM device_cache) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (${known_devices})
WHERE found_in = 'logs'
