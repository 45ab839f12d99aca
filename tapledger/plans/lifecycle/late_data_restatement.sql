SELECT app_id, plan_id, day AS stat_date,
    sum(sign * (kind = 'launch')::INT)::BIGINT AS launch_delta, sum(sign * is_new)::BIGINT AS active_delta,
    sum(sign * (kind = 'reg')::INT)::BIGINT AS reg_delta, sum(sign * (kind = 'pay')::INT)::BIGINT AS pay_count_delta,
    coalesce(sum(sign * amount), 0)::DECIMAL(18, 2) AS pay_amount_delta
FROM (SELECT *, 1 AS sign FROM (${accepted_messages}) UNION ALL SELECT *, -1 FROM (${accepted_on_arrival}))
GROUP BY ALL
HAVING launch_delta != 0 OR active_delta != 0 OR reg_delta != 0 OR pay_count_delta != 0 OR pay_amount_delta != 0
