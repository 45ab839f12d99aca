WITH requests AS (${new_device_requests}),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY request_id, priority) AS on_key FROM (${click_candidates})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY priority, click_ts, click_id) = 1
)
SELECT device_key, appid, os, event_id, ts AS active_ts, match_key, click_id, plan_id, channel_id,
    coalesce((SELECT on_key FROM winners WHERE winners.request_id = device_key), 0) AS candidate_count
FROM requests JOIN (${request_credit}) USING (request_id)
