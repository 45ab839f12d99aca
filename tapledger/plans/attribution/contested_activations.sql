WITH requests AS (${past_activations}), candidates AS (${click_candidates})
SELECT w.channel_id AS winner_channel_id, c.channel_id AS rival_channel_id, count(DISTINCT request_id) AS activations,
    count(DISTINCT request_id) FILTER (c.click_ts > w.click_ts) AS rival_later_count
FROM candidates AS c JOIN (${winning_clicks}) AS w USING (request_id)
WHERE c.channel_id != w.channel_id
GROUP BY ALL
