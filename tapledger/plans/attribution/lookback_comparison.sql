WITH requests AS (SELECT *, unnest([1, 3, 7, 14, 30]) AS lookback_days FROM (${past_activations})),
earlier AS (SELECT DISTINCT * FROM (${earlier_clicks})),
outcomes AS (
    SELECT r.request_id, lookback_days, c.click_id, coalesce(c.channel_id, '0') AS channel_id
    FROM requests AS r LEFT JOIN earlier AS c ON c.request_id = r.request_id AND age_seconds <= lookback_days * 86400
    QUALIFY row_number() OVER (PARTITION BY r.request_id, lookback_days
        ORDER BY priority, click_ts DESC, click_id DESC) = 1
)
SELECT o.lookback_days, o.channel_id, count(*) AS activations,
    count(*) FILTER (o.click_id IS DISTINCT FROM usual.click_id) AS changed_count
FROM outcomes AS o JOIN outcomes AS usual ON usual.request_id = o.request_id AND usual.lookback_days = 7
GROUP BY ALL
