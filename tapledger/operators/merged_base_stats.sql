-- The rows of `stored` merged with the launches and registrations among `counted`.
SELECT app_id, plan_id, stat_date, first(channel_id ORDER BY stat_id NULLS LAST, ts, event_id) AS channel_id,
    coalesce(sum(launch_count), 0)::BIGINT AS launch_count,
    coalesce(sum(active_count), 0)::BIGINT AS active_count,
    coalesce(sum(reg_count), 0)::BIGINT AS reg_count
FROM (
    FROM stored
    UNION ALL BY NAME
    SELECT app_id, plan_id, day AS stat_date, channel_id, ts, event_id,
        (kind = 'launch')::INT AS launch_count, is_new AS active_count, (kind = 'reg')::INT AS reg_count
    FROM counted WHERE kind != 'pay'
)
GROUP BY ALL
