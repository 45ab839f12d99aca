SELECT event_id, msg_id, arrived_at, kind, device_key, ts, external_ip, amount FROM (${decode_messages})
