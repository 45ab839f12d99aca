-- The stored pay statistics merged with the payments among `counted`.
SELECT app_id, plan_id, active_date, pay_days, active_date + pay_days - 1 AS pay_date,
    first(channel_id ORDER BY stat_id NULLS LAST, ts, event_id) AS channel_id,
    coalesce(sum(pay_amount), 0)::DECIMAL(18, 2) AS pay_amount, sum(pay_count)::BIGINT AS pay_count
FROM (
    SELECT * EXCLUDE (pay_date) FROM pay_stats
    UNION ALL BY NAME
    SELECT app_id, plan_id, active_day AS active_date, day_number AS pay_days, channel_id, ts, event_id,
        amount AS pay_amount, 1 AS pay_count
    FROM counted WHERE kind = 'pay'
)
GROUP BY ALL
