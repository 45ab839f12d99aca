SELECT event_id, device_key, appid, os, kind, ts, amount, active_ts, prev_launch_ts, plan_id, channel_id, is_new,
    day_number
FROM (${accepted_messages})
