WITH launches AS (
    SELECT appid, device_key, (ts AT TIME ZONE 'UTC')::DATE AS day,
        min(day) OVER (PARTITION BY device_key) AS active_day
    FROM (${decode_messages})
    WHERE kind = 'launch'
)
SELECT appid, active_day, (day - active_day + 1)::INT AS retention_days, count(DISTINCT device_key) AS device_count
FROM launches
GROUP BY ALL
