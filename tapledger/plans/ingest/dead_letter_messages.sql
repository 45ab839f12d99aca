SELECT msg_id, topic, arrived_at, reason, octet_length(payload) AS payload_bytes
FROM (${checked_messages})
WHERE reason IS NOT NULL
