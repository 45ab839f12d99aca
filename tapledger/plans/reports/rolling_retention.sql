WITH launches AS (
    SELECT device_key, max(day) AS last_day FROM (${device_log_rows}) WHERE log_kind = 'launch' GROUP BY 1
),
checkpoints AS (SELECT *, unnest([2, 7, 14, 30]) AS day_number FROM (${logged_activations}))
SELECT appid, channel_id, date_trunc('week', day)::DATE AS cohort_week, day_number, count(*) AS eligible_count,
    count(*) FILTER (last_day - day + 1 >= day_number) AS retained_count,
    retained_count / eligible_count AS retention_rate
FROM checkpoints LEFT JOIN launches USING (device_key)
WHERE day + day_number - 1 <= (SELECT max(last_day) FROM launches)
GROUP BY 1, 2, 3, 4
