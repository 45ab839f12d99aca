-- The rows of the four logs under common column names, with the device they name, if any.
WITH stacked AS (
    SELECT 'active' AS log_kind, * RENAME (active_time AS ts) FROM active_log
    UNION ALL BY NAME SELECT 'launch' AS log_kind, * RENAME (launch_time AS ts) FROM launch_log
    UNION ALL BY NAME SELECT 'reg' AS log_kind, * RENAME (reg_time AS ts) FROM reg_log
    UNION ALL BY NAME SELECT 'pay' AS log_kind, * RENAME (pay_time AS ts) FROM pay_log
), reported AS (
    SELECT *, CASE os WHEN 1 THEN oaid_md5 WHEN 2 THEN uuid_md5 END AS reported_id FROM stacked
)
SELECT log_kind, log_id, os, appid, imei_md5 AS imei, oaid_md5 AS oaid, androidid_md5 AS androidid, mac_md5 AS mac,
    uuid_md5 AS uuid, idfa_md5 AS idfa, model, ip, external_ip, plan_id, channel_id, ts, pay_amount AS amount,
    (ts AT TIME ZONE 'UTC')::DATE AS day,
    CASE WHEN regexp_matches(reported_id, '[^0:. -]') THEN reported_id END AS device_id,
    appid || '-' || device_id AS device_key
FROM reported
