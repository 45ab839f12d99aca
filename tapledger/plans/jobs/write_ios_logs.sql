SELECT unnest(CASE is_new WHEN 1 THEN [kind, 'active'] ELSE [kind] END) AS log_kind, event_id, appid,
    uuid AS uuid_md5, idfa AS idfa_md5, model, ip, external_ip, plan_id, channel_id, ts AS log_time,
    amount AS pay_amount
FROM (${accepted_messages})
WHERE os = 2
