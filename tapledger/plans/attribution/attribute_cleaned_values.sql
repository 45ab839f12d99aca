WITH requests AS (${new_device_requests}),
usual AS (SELECT request_id, click_id AS usual_id FROM (${last_click_credit})),
keyed AS (FROM requests UNION ALL BY NAME FROM (${all_clicks})),
meant AS (
    SELECT * REPLACE (CASE
        WHEN regexp_full_match(key_value, '__\w+__|\{\w+\}') THEN NULL
        WHEN match_key = 'external_ip' THEN trim(split_part(key_value, ',', 1), ' ')
        WHEN regexp_full_match(key_value, '[0-9a-fA-F]{32}') THEN lower(key_value)
        ELSE md5(key_value)
    END AS key_value)
    FROM (${usable_keys})
), candidates AS (
    SELECT r.request_id, priority, r.match_key, c.click_id, c.click_ts, c.plan_id, c.channel_id
    FROM meant AS r JOIN meant AS c USING (os, priority, key_value)
    WHERE regexp_matches(key_value, '[^0:. -]') AND c.click_ts BETWEEN r.ts - INTERVAL 168 HOURS AND r.ts
), winners AS (${winning_clicks})
SELECT device_key, appid, os, event_id, ts AS active_ts, match_key, click_id, plan_id, channel_id,
    click_id IS DISTINCT FROM usual_id AS changed
FROM requests JOIN (${request_credit}) USING (request_id) JOIN usual USING (request_id)
