WITH requests AS (${new_device_requests}), candidates AS (${earlier_clicks}), winners AS (${winning_clicks})
SELECT device_key, appid, os, event_id, ts AS active_ts, match_key, click_id, plan_id, channel_id,
    (SELECT floor(age_seconds)::BIGINT FROM winners WHERE winners.request_id = device_key) AS click_age_seconds
FROM requests JOIN (${request_credit}) USING (request_id)
