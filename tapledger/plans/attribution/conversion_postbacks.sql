WITH requests AS (${past_activations})
SELECT device_key,
    MAP {'active': 'activated', 'reg': 'registered', 'launch': 'returned', 'pay': 'paid'}[e.log_kind] AS milestone,
    e.ts AS reached_at, e.amount, a.os, c.click_id, c.plan_id, c.channel_id
FROM requests AS a
JOIN (${last_click_credit}) AS c USING (request_id)
JOIN (${device_log_rows}) AS e USING (device_key)
WHERE c.channel_id != '0' AND e.ts >= a.ts
    AND (e.log_kind != 'launch' OR e.day = a.day + 1) AND (e.log_kind != 'pay' OR e.amount > 0)
QUALIFY row_number() OVER (PARTITION BY device_key, e.log_kind ORDER BY e.ts, e.log_id) = 1
