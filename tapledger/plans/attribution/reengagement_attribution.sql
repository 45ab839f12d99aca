WITH requests AS (
    SELECT *, log_id AS request_id,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device_key ORDER BY ts, log_id)) AS idle_us
    FROM (${device_log_rows})
    WHERE log_kind = 'launch'
    QUALIFY idle_us > 7 * 86400000000
)
SELECT log_id, device_key, ts AS launch_time, r.plan_id AS logged_plan_id, (idle_us // 86400000000)::INT AS idle_days,
    match_key, click_id, c.plan_id, c.channel_id
FROM requests AS r JOIN (${last_click_credit}) AS c USING (request_id)
