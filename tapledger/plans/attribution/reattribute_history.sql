WITH requests AS (${past_activations}),
revenue AS (SELECT device_key, sum(amount) AS total FROM (${device_log_rows}) GROUP BY device_key)
SELECT device_key, r.plan_id AS old_plan_id, r.channel_id AS old_channel_id,
    c.plan_id AS new_plan_id, c.channel_id AS new_channel_id, match_key, click_id,
    coalesce(total, 0)::DECIMAL(18, 2) AS moved_amount
FROM requests AS r JOIN (${last_click_credit}) AS c USING (request_id) LEFT JOIN revenue USING (device_key)
WHERE r.plan_id != c.plan_id OR r.channel_id != c.channel_id
