SELECT event_id, device_key, kind, ts, amount, active_ts,
    CASE WHEN active_ts IS NULL THEN 'no_activation' ELSE 'before_activation' END AS reason
FROM (${decode_messages}) JOIN (${classify_devices}) USING (device_key)
WHERE active_ts IS NULL OR ts < active_ts
