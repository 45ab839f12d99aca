WITH timed AS (SELECT *, epoch_us(arrived_at) - epoch_us(ts) <= 86400000000 AS in_time FROM (${decode_messages}))
SELECT appid, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (in_time AND kind = 'launch') AS launch_count,
    count(*) FILTER (in_time AND kind = 'reg') AS reg_count,
    count(*) FILTER (in_time AND kind = 'pay') AS pay_count,
    coalesce(sum(amount) FILTER (in_time), 0)::DECIMAL(18, 2) AS pay_amount,
    count(DISTINCT device_key) FILTER (in_time) AS device_count, count(*) FILTER (NOT in_time) AS too_late_count
FROM timed
GROUP BY ALL
