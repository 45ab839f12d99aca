WITH gaps AS (
    SELECT *, epoch_us(click_ts) - epoch_us(lag(click_ts) OVER (
        PARTITION BY os, appid, imei, oaid, androidid, mac, idfa, external_ip, plan_id, channel_id
        ORDER BY click_ts, click_id
    )) AS gap_us
    FROM (${all_clicks})
)
SELECT os, coalesce(channel_id, '0') AS channel_id, (click_ts AT TIME ZONE 'UTC')::DATE AS click_date,
    count(*) AS click_count, count(*) FILTER (gap_us <= 60000000) AS repeat_count,
    repeat_count / click_count AS repeat_share
FROM gaps
GROUP BY 1, 2, 3
