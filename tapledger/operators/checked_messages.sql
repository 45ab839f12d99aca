-- Each message once, with its typed fields and the reason, if any, for rejecting it.
WITH parsed AS (${parsed_messages}),
fields AS (SELECT msg_id, map_from_entries(list((name, value))) AS f FROM (${payload_fields}) GROUP BY msg_id),
typed AS (
    SELECT msg_id, topic, payload, arrived_at, body, topic AS kind,
        CASE WHEN regexp_full_match(f['event_id'], '[0-9]{1,18}')
            THEN try_cast(f['event_id'] AS BIGINT) END AS event_id,
        CASE WHEN regexp_full_match(f['ts'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f['ts'] >= '0001'
            THEN try_strptime(f['ts'], '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS ts,
        CASE f['os'] WHEN '1' THEN 1 WHEN '2' THEN 2 END AS os,
        CASE f['os'] WHEN '1' THEN f['oaid'] ELSE f['uuid'] END AS device_id,
        f['appid'] AS appid, f['imei'] AS imei, f['oaid'] AS oaid, f['androidid'] AS androidid, f['mac'] AS mac,
        f['uuid'] AS uuid, f['idfa'] AS idfa, f['deviceModel'] AS model, f['externalip'] AS external_ip,
        CASE f['os'] WHEN '1' THEN f['ip'] ELSE f['ipAddress'] END AS ip,
        CASE WHEN topic = 'pay' AND regexp_full_match(f['amount'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(try_cast(f['amount'] AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END AS amount
    FROM parsed LEFT JOIN fields USING (msg_id)
)
SELECT *, appid || '-' || device_id AS device_key, CASE
    WHEN topic NOT IN ('launch', 'reg', 'pay') THEN 'unknown_topic'
    WHEN body IS NULL THEN 'bad_json'
    WHEN os IS NULL THEN 'bad_os'
    WHEN coalesce(appid, '') = '' THEN 'no_appid'
    WHEN NOT regexp_matches(coalesce(device_id, ''), '[^0:. -]') THEN 'no_device'
    WHEN event_id IS NULL THEN 'bad_event_id'
    WHEN ts IS NULL THEN 'bad_ts'
    WHEN topic = 'pay' AND amount IS NULL THEN 'bad_amount'
END AS reason
FROM typed
