-- Each device's earliest row in the activation log.
SELECT * FROM (${device_log_rows}) WHERE log_kind = 'active'
QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY ts, log_id) = 1
