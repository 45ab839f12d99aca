WITH launches AS (
    SELECT *, first_value(event_id) OVER arrival AS active_event_id, first_value(ts) OVER arrival AS active_ts
    FROM (${decode_messages})
    WHERE kind = 'launch'
    WINDOW arrival AS (PARTITION BY device_key ORDER BY arrived_at, event_id)
)
SELECT device_key, active_event_id, active_ts, max(ts) AS last_launch_ts, count(*) AS launch_count,
    count(*) FILTER (ts < active_ts) AS older_launch_count
FROM launches
GROUP BY ALL
