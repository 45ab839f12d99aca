WITH RECURSIVE activations AS (FROM (${device_log_rows}) WHERE log_kind = 'active'),
held AS (
    SELECT DISTINCT device_key, device_id, identifier, value
    FROM (UNPIVOT activations ON imei, oaid, androidid, mac, uuid, idfa INTO NAME identifier VALUE value)
    WHERE regexp_matches(value, '[^0:. -]')
    QUALIFY count(DISTINCT device_id) OVER (PARTITION BY identifier, value) <= 10
), links AS (
    SELECT DISTINCT a.device_key AS one, b.device_key AS other FROM held AS a JOIN held AS b USING (identifier, value)
),
reachable (device_key, reached) AS (
    SELECT device_key, device_key FROM activations
    UNION
    SELECT device_key, other FROM reachable JOIN links ON one = reached
), clusters AS (
    SELECT device_key, min(reached) AS cluster_key, count(*) AS cluster_size FROM reachable GROUP BY device_key
),
devices AS (SELECT device_key, appid, min(ts) AS ts FROM activations GROUP BY ALL)
SELECT device_key, cluster_key, cluster_size, ts > min(ts) OVER (PARTITION BY cluster_key, appid) AS is_reinstall
FROM devices JOIN clusters USING (device_key)
