WITH weeks AS (
    SELECT DISTINCT appid, device_key, date_trunc('week', day)::DATE AS week_start
    FROM (${device_log_rows}) WHERE log_kind = 'launch'
), this_week AS (SELECT *, week_start = min(week_start) OVER (PARTITION BY device_key) AS is_first FROM weeks),
last_week AS (SELECT appid, device_key, week_start + 7 AS week_start, true AS was_active FROM weeks)
SELECT appid, week_start, count(is_first) AS active_count, count(*) FILTER (is_first) AS first_seen_count,
    count(is_first) FILTER (was_active) AS continuing_count,
    count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_count,
    count(*) FILTER (is_first IS NULL) AS lost_count
FROM this_week FULL JOIN last_week USING (appid, device_key, week_start)
WHERE week_start <= (SELECT max(week_start) FROM weeks)
GROUP BY ALL
