WITH timed AS (
    SELECT *, min(arrived_at) FILTER (kind = 'launch') OVER (PARTITION BY device_key) AS launched_at,
        arrived_at + INTERVAL 24 HOURS AS deadline
    FROM (${decode_messages}) ANTI JOIN (${known_devices}) USING (device_key)
)
SELECT event_id, device_key, kind, arrived_at, CASE
        WHEN launched_at <= deadline THEN 'released'
        WHEN (SELECT max(arrived_at) FROM device_messages) > deadline THEN 'expired'
        ELSE 'waiting'
    END AS status,
    CASE WHEN launched_at <= deadline THEN launched_at END AS released_at
FROM timed
WHERE kind != 'launch' AND (launched_at IS NULL OR launched_at > arrived_at)
