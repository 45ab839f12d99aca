WITH phones AS (
    SELECT *, true AS is_new FROM (${new_device_requests})
    UNION ALL BY NAME SELECT *, false AS is_new FROM (${logged_activations})
), traits AS (
    SELECT *, CASE name
        WHEN 'imei' THEN [imei] WHEN 'androidid' THEN [androidid] WHEN 'mac' THEN [mac] WHEN 'idfa' THEN [idfa]
        ELSE [ip, model, external_ip]
    END AS parts
    FROM phones JOIN (
        VALUES (1, 1, 'imei'), (1, 2, 'androidid'), (1, 3, 'mac'), (2, 1, 'idfa'), (2, 2, 'network')
    ) AS names (os, priority, name) USING (os)
    WHERE len([part FOR part IN parts IF regexp_matches(part, '[^0:. -]')]) = len(parts)
), rare AS (
    FROM traits WHERE NOT is_new QUALIFY count(DISTINCT device_id) OVER (PARTITION BY name, parts) <= 10
)
SELECT n.device_key, appid, n.ts AS active_ts, name AS recognized_by, e.device_key AS earlier_device_key,
    e.ts AS earlier_active_ts, e.plan_id AS earlier_plan_id, e.channel_id AS earlier_channel_id
FROM traits AS n JOIN rare AS e USING (appid, name, parts)
WHERE n.is_new AND e.ts <= n.ts
QUALIFY row_number() OVER (PARTITION BY n.device_key ORDER BY n.priority, e.ts, e.log_id) = 1
