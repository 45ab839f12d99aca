-- The rows of `device_events` at or after their device's activation, starting from the states in `known`.
WITH requests AS (${new_activations}),
states AS (
    SELECT device_key, active_ts, last_launch_ts, plan_id, channel_id FROM known
    UNION ALL BY NAME
    SELECT device_key, ts AS active_ts, plan_id, channel_id, event_id AS active_event_id
    FROM requests JOIN (${last_click_credit}) USING (request_id)
), ordered AS (
    SELECT *, max(ts) FILTER (kind = 'launch') OVER (
        PARTITION BY device_key ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS launched_before
    FROM device_events
)
SELECT *, appid AS app_id, greatest(active_ts, last_launch_ts, launched_before) AS prev_launch_ts,
    (event_id IS NOT DISTINCT FROM active_event_id)::INT AS is_new,
    (ts AT TIME ZONE 'UTC')::DATE AS day, (active_ts AT TIME ZONE 'UTC')::DATE AS active_day,
    (day - active_day + 1)::INT AS day_number
FROM ordered JOIN states USING (device_key)
WHERE ts >= active_ts
