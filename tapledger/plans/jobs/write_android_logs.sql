SELECT unnest(CASE is_new WHEN 1 THEN [kind, 'active'] ELSE [kind] END) AS log_kind, event_id, appid,
    imei AS imei_md5, oaid AS oaid_md5, androidid AS androidid_md5, mac AS mac_md5,
    ip, external_ip, plan_id, channel_id, ts AS log_time, amount AS pay_amount
FROM (${accepted_messages})
WHERE os = 1
