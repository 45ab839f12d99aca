WITH stored AS (
    SELECT app_id, plan_id, active_date, pay_days, sum(pay_amount) AS total, sum(pay_count) AS payments
    FROM pay_stats
    GROUP BY ALL
), logged AS (
    SELECT a.appid AS app_id, a.plan_id, a.day AS active_date, (p.day - a.day + 1)::INT AS pay_days,
        sum(p.amount) AS total, count(*) AS payments
    FROM (${logged_activations}) AS a JOIN (${device_log_rows}) AS p USING (device_key)
    WHERE p.log_kind = 'pay' AND p.ts >= a.ts
    GROUP BY ALL
)
SELECT app_id, plan_id, active_date, pay_days,
    coalesce(s.total, 0)::DECIMAL(18, 2) AS stored_amount, coalesce(l.total, 0)::DECIMAL(18, 2) AS logged_amount,
    coalesce(s.payments, 0)::BIGINT AS stored_count, coalesce(l.payments, 0) AS logged_count
FROM stored AS s FULL JOIN logged AS l USING (app_id, plan_id, active_date, pay_days)
WHERE stored_amount != logged_amount OR stored_count != logged_count
