-- Every pair of a row of `requests` and a click that is not later than it, once per key that they share.
SELECT r.request_id, r.os, r.ts, priority, r.match_key, c.click_id, c.click_ts, c.appid = r.appid AS same_app,
    coalesce(c.plan_id, '0') AS plan_id, coalesce(c.channel_id, '0') AS channel_id,
    (epoch_us(r.ts) - epoch_us(c.click_ts)) / 1e6 AS age_seconds
FROM (WITH keyed AS (FROM requests) ${usable_keys}) AS r
JOIN (WITH keyed AS (${all_clicks}) ${usable_keys}) AS c USING (os, priority, key_value)
WHERE c.click_ts <= r.ts
