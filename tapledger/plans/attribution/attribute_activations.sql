WITH requests AS (${new_device_requests})
SELECT device_key, appid, os, event_id, ts AS active_ts, match_key, click_id, plan_id, channel_id
FROM requests JOIN (${last_click_credit}) USING (request_id)
