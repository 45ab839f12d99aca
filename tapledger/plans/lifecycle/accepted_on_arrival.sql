-- The accepted events of the archived messages when each is dated by its arrival.
WITH device_events AS (SELECT * REPLACE (arrived_at AS ts) FROM (${decode_messages})), known AS (${known_devices})
SELECT * FROM (${accepted_events})
