SELECT device_key, log_id, appid, os, ts AS active_time, plan_id
FROM (${logged_activations})
WHERE device_key NOT IN (SELECT device_key FROM (${device_log_rows}) WHERE log_kind = 'launch')
