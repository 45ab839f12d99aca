WITH requests AS (${past_activations}), candidates AS (${click_candidates}),
wins AS (SELECT os, click_id, count(*) AS devices FROM (${winning_clicks}) GROUP BY ALL)
SELECT os, coalesce(plan_id, '0') AS plan_id, coalesce(channel_id, '0') AS channel_id,
    count(*) AS click_count, count(devices) AS winning_clicks, coalesce(sum(devices), 0)::BIGINT AS activations,
    count(devices) / count(*) AS conversion_rate
FROM (${all_clicks}) LEFT JOIN wins USING (os, click_id)
WHERE click_ts <= (SELECT max(ts) FROM requests)
GROUP BY 1, 2, 3
