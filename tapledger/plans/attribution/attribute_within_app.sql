WITH requests AS (${new_device_requests}),
any_app AS (SELECT request_id, click_id AS any_app_click_id FROM (${last_click_credit})),
candidates AS (FROM (${click_candidates}) WHERE same_app),
winners AS (${winning_clicks})
SELECT device_key, appid, os, event_id, ts AS active_ts, match_key, click_id, plan_id, channel_id,
    click_id IS DISTINCT FROM any_app_click_id AS changed
FROM requests JOIN (${request_credit}) USING (request_id) JOIN any_app USING (request_id)
