SELECT kind, os, (ts AT TIME ZONE 'UTC')::DATE AS event_date,
    count(*) AS event_count, count(DISTINCT device_key) AS device_count
FROM (${decode_messages})
GROUP BY ALL
