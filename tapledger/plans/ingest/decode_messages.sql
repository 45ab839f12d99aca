SELECT event_id, msg_id, arrived_at, kind, ts, os, appid, device_key,
    imei, oaid, androidid, mac, uuid, idfa, model, ip, external_ip, amount
FROM (${checked_messages})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_id) = 1
