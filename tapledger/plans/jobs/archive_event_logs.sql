WITH marked AS (
    SELECT *, log_id = min(log_id) OVER (
        PARTITION BY log_kind, os, appid, imei, oaid, androidid, mac, uuid, idfa, model, ip, external_ip,
            plan_id, channel_id, ts, amount
    ) AS kept
    FROM (${all_log_rows})
)
SELECT log_kind, os, day AS log_date, count(*) AS read_count, count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS dropped_count, max(log_id) FILTER (kept) AS max_kept_log_id
FROM marked
GROUP BY ALL
