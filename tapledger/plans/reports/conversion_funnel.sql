WITH devices AS (
    SELECT a.appid, a.plan_id, a.device_key, a.ts,
        min(r.ts) FILTER (r.log_kind = 'reg') AS first_reg,
        min(r.ts) FILTER (r.amount > 0) AS first_pay, max(r.ts) FILTER (r.amount > 0) AS last_pay
    FROM (${logged_activations}) AS a
    LEFT JOIN (${device_log_rows}) AS r ON r.device_key = a.device_key AND r.ts >= a.ts
    GROUP BY ALL
)
SELECT appid, plan_id, count(*) AS activated, count(first_reg) AS registered, count(first_pay) AS paid,
    count(*) FILTER (last_pay >= first_reg) AS paid_after_reg,
    list((epoch_us(first_pay) - epoch_us(ts)) // 1000000 ORDER BY epoch_us(first_pay) - epoch_us(ts))[(paid + 1) // 2]
        AS median_seconds_to_pay
FROM devices
GROUP BY appid, plan_id
