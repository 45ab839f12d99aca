SELECT log_id, device_key, ts AS launch_time, row_number() OVER history AS launch_number,
    lag(ts) OVER history AS prev_launch_time, (epoch_us(ts) - epoch_us(lag(ts) OVER history)) // 1000000 AS gap_seconds,
    row_number() OVER (PARTITION BY device_key, day ORDER BY ts, log_id) = 1 AS first_of_day,
    lead(log_id) OVER history IS NULL AS is_latest
FROM (${device_log_rows})
WHERE log_kind = 'launch'
WINDOW history AS (PARTITION BY device_key ORDER BY ts, log_id)
