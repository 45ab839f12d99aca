-- Every cache entry, with its state fields if it is readable.
WITH objects AS (
    SELECT cache_key, CASE WHEN json_valid(cache_value) THEN cache_value END AS entry FROM device_cache
), fields AS (
    SELECT cache_key AS device_key, entry ->> 'planid' AS plan_id, entry ->> 'channelid' AS channel_id,
        [
            CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(text, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END
            FOR text IN [entry ->> 'activetime', entry ->> 'launchtime']
        ] AS times
    FROM objects
)
SELECT device_key, times[1] AS active_ts, times[2] AS last_launch_ts, plan_id, channel_id,
    list_count(times) = 2 AND plan_id IS NOT NULL AND channel_id IS NOT NULL AS readable
FROM fields
