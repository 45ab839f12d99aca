WITH starts AS (
    SELECT os, device_id, appid, min(ts) AS ts, count(*) OVER (PARTITION BY appid) AS phones
    FROM (${device_log_rows}) WHERE log_kind = 'active'
    GROUP BY os, device_id, appid
)
SELECT a.appid AS appid_a, b.appid AS appid_b, count(*) AS shared_phones,
    count(*) FILTER (a.ts < b.ts) AS a_first_count, count(*) FILTER (b.ts < a.ts) AS b_first_count,
    count(*) / (max(a.phones) + max(b.phones) - count(*)) AS jaccard
FROM starts AS a JOIN starts AS b USING (os, device_id)
WHERE a.appid < b.appid
GROUP BY ALL
