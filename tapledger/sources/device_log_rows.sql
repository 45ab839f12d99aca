-- The log rows that name a device.
SELECT * FROM (${all_log_rows}) WHERE device_key IS NOT NULL
