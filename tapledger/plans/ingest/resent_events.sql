SELECT event_id, count(*) AS copy_count, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    first(msg_id ORDER BY arrived_at, msg_id) AS kept_msg_id, count(DISTINCT (topic, payload)) > 1 AS conflicting
FROM (${checked_messages})
WHERE reason IS NULL
GROUP BY event_id
HAVING count(*) > 1
