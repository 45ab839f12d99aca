WITH reported AS (
    SELECT os, match_key, key_value, count(DISTINCT device_id) AS phone_count, count(*) AS launch_count
    FROM (WITH keyed AS (FROM (${device_log_rows}) WHERE log_kind = 'launch') ${usable_keys})
    GROUP BY ALL
), clicked AS (
    SELECT os, match_key, key_value, count(*) AS clicks FROM (WITH keyed AS (${all_clicks}) ${usable_keys}) GROUP BY ALL
)
SELECT reported.*, coalesce(clicks, 0) AS click_count
FROM reported LEFT JOIN clicked USING (os, match_key, key_value)
WHERE phone_count >= 3
