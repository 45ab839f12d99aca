-- The earliest launch among `device_events` of each device that is not in `known`.
SELECT *, device_key AS request_id FROM device_events ANTI JOIN known USING (device_key)
WHERE kind = 'launch'
QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY ts, event_id) = 1
