WITH requests AS (${past_activations}), candidates AS (${click_candidates}),
winners AS (SELECT request_id, priority AS won_on, click_id AS winner FROM (${winning_clicks})),
usable AS (SELECT request_id, priority, key_value FROM (WITH keyed AS (FROM requests) ${usable_keys})),
hits AS (
    SELECT request_id, priority, first(click_id ORDER BY click_ts DESC, click_id DESC) AS latest,
        count(*) OVER (PARTITION BY request_id) AS keys_hit
    FROM candidates
    GROUP BY request_id, priority
)
SELECT os, match_key, count(*) AS activations, count(key_value) AS usable_count, count(latest) AS candidate_count,
    count(*) FILTER (priority = won_on) AS won_count, count(*) FILTER (keys_hit = 1) AS only_count,
    count(*) FILTER (latest = winner) AS agree_count
FROM requests JOIN (${match_keys}) USING (os)
LEFT JOIN usable USING (request_id, priority) LEFT JOIN hits USING (request_id, priority)
LEFT JOIN winners USING (request_id)
GROUP BY ALL
