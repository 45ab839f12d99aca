WITH as_sent AS (${checked_messages}),
corrections AS (
    SELECT msg_id, topic, arrived_at, body, body ->> 'ts' AS sent_ts, body ->> 'amount' AS sent_amount,
        CASE WHEN regexp_full_match(sent_ts, '\d{10}|\d{13}')
            THEN ',"ts":"' || make_timestamp(sent_ts[1:10]::BIGINT * 1000000) || '"' END AS ts_field,
        CASE WHEN regexp_full_match(sent_amount, '-?\d+,\d\d?')
            THEN ',"amount":"' || replace(sent_amount, ',', '.') || '"' END AS amount_field
    FROM as_sent WHERE reason IS NOT NULL
), repaired AS (
    WITH device_messages AS (
        SELECT msg_id, lower(topic) AS topic, arrived_at,
            encode(regexp_replace(body, '\}\s*$', concat(ts_field, amount_field, '}'))) AS payload
        FROM corrections
    )
    ${decode_messages}
)
SELECT r.event_id, msg_id, s.reason AS rejected_for, r.kind, r.device_key, r.ts, r.amount
FROM repaired AS r JOIN as_sent AS s USING (msg_id)
WHERE r.event_id NOT IN (SELECT event_id FROM as_sent WHERE reason IS NULL)
