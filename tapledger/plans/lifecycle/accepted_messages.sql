-- The accepted events of the archived messages, starting from the stored devices.
WITH device_events AS (${decode_messages}), known AS (${known_devices})
SELECT * FROM (${accepted_events})
