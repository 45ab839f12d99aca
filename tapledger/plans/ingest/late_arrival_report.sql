WITH delays AS (
    SELECT kind, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, (ts AT TIME ZONE 'UTC')::DATE AS event_date,
        floor((epoch_us(arrived_at) - epoch_us(ts)) / 1e6)::BIGINT AS delay
    FROM (${decode_messages})
)
SELECT kind, arrival_date, count(*) AS event_count,
    count(*) FILTER (delay < 0) AS ahead_count,
    count(*) FILTER (delay BETWEEN 0 AND 59) AS prompt_count,
    count(*) FILTER (delay BETWEEN 60 AND 86399) AS late_count,
    count(*) FILTER (delay >= 86400) AS very_late_count,
    count(*) FILTER (event_date < arrival_date) AS earlier_day_count,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
