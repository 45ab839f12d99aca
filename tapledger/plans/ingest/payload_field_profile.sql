WITH parsed AS (${parsed_messages})
SELECT topic, name AS field_name, count(*) AS message_count,
    count(*) FILTER (value IS NULL OR value = '') AS empty_count,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM parsed JOIN (${payload_fields}) USING (msg_id)
GROUP BY ALL
