WITH requests AS (${past_activations}), candidates AS (${click_candidates}),
delays AS (
    SELECT os, channel_id, floor(age_seconds)::BIGINT AS delay,
        count(*) OVER (PARTITION BY os, channel_id ORDER BY floor(age_seconds)) AS not_longer,
        count(*) OVER (PARTITION BY os, channel_id) AS total
    FROM (${winning_clicks})
)
SELECT os, channel_id, count(*) AS activations,
    count(*) FILTER (delay < 10) AS under_10s_count, count(*) FILTER (delay > 86400) AS over_1d_count,
    min(delay) FILTER (not_longer * 2 >= total) AS p50_seconds,
    min(delay) FILTER (not_longer * 10 >= total * 9) AS p90_seconds
FROM delays
GROUP BY ALL
