SELECT appid, count(*) FILTER (kind = 'launch') AS launch_count, count(*) FILTER (kind = 'reg') AS reg_count,
    count(*) FILTER (kind = 'pay') AS pay_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS pay_amount,
    max(arrived_at) AS last_arrived_at
FROM (${decode_messages})
GROUP BY appid
