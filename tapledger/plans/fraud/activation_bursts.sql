SELECT device_key, appid, plan_id, external_ip, ts AS active_time, count(*) OVER (
    PARTITION BY appid, plan_id, external_ip ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW
) AS burst_size
FROM (${logged_activations})
WHERE plan_id != '0' AND regexp_matches(external_ip, '[^0:. -]')
QUALIFY burst_size >= 5
