-- The stored retention statistics merged with the returns among `counted`.
SELECT app_id, plan_id, active_day, retention_days,
    first(channel_id ORDER BY stat_id NULLS LAST, ts, event_id) AS channel_id,
    sum(retention_count)::BIGINT AS retention_count
FROM (
    FROM retention_stats
    UNION ALL BY NAME
    SELECT app_id, plan_id, active_day, day_number AS retention_days, channel_id, ts, event_id, 1 AS retention_count
    FROM counted WHERE kind = 'launch' AND day > active_day AND day > (prev_launch_ts AT TIME ZONE 'UTC')::DATE
)
GROUP BY ALL
