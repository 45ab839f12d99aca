SELECT r.log_kind, r.log_id, r.device_key, CASE
        WHEN r.device_key IS NULL THEN 'no_device'
        WHEN r.log_kind = 'active' AND r.log_id != a.log_id THEN 'repeat_activation'
        WHEN a.log_id IS NULL THEN 'no_activation'
        WHEN r.ts < a.ts THEN 'before_activation'
        WHEN (r.plan_id, r.channel_id) != (a.plan_id, a.channel_id) THEN 'plan_differs'
    END AS problem,
    r.plan_id, a.plan_id AS activation_plan_id
FROM (${all_log_rows}) AS r LEFT JOIN (${logged_activations}) AS a ON a.device_key = r.device_key
WHERE problem IS NOT NULL
