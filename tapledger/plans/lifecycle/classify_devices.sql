WITH seen AS (
    SELECT device_key, count(*) AS event_count, count(*) FILTER (kind = 'launch') AS launch_count,
        min(ts) FILTER (kind = 'launch') AS first_launch
    FROM (${decode_messages})
    GROUP BY device_key
)
SELECT device_key, CASE WHEN found_in IS NOT NULL THEN found_in WHEN launch_count > 0 THEN 'new'
    ELSE 'unknown' END AS status,
    coalesce(known.active_ts, first_launch) AS active_ts, event_count, launch_count
FROM seen LEFT JOIN (${known_devices}) AS known USING (device_key)
