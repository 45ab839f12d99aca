WITH requests AS (
    SELECT *, event_id AS request_id FROM (${decode_messages}) SEMI JOIN (${unattributed_events}) USING (event_id)
    WHERE kind = 'pay'
)
SELECT event_id, device_key, appid, os, ts, amount, match_key, click_id, plan_id, channel_id
FROM requests JOIN (${last_click_credit}) USING (request_id)
