SELECT device_key, a.appid, a.plan_id, a.channel_id, a.ts AS active_time,
    count(*) FILTER (r.log_kind = 'launch') AS launch_count,
    count(DISTINCT r.day) FILTER (r.log_kind = 'launch') AS launch_days,
    max(r.ts) FILTER (r.log_kind = 'launch') AS last_launch_time,
    min(r.ts) FILTER (r.log_kind = 'reg') AS first_reg_time, min(r.ts) FILTER (r.log_kind = 'pay') AS first_pay_time,
    count(*) FILTER (r.log_kind = 'pay') AS pay_count, coalesce(sum(r.amount), 0)::DECIMAL(18, 2) AS revenue
FROM (${logged_activations}) AS a JOIN (${device_log_rows}) AS r USING (device_key)
GROUP BY ALL
