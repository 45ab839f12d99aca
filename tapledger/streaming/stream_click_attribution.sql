WITH requests AS (
    SELECT * REPLACE (arrived_at AS ts), device_key AS request_id FROM (${decode_messages})
    WHERE kind = 'launch'
    QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY arrived_at, event_id) = 1
)
SELECT device_key, event_id, os, ts AS active_ts, match_key, click_id, plan_id, channel_id
FROM requests JOIN (${last_click_credit}) USING (request_id)
