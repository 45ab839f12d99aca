SELECT topic, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
    count(*) AS message_count, count(body) AS decoded_count, count(*) - count(body) AS failed_count
FROM (${parsed_messages})
WHERE topic IN ('launch', 'reg', 'pay')
GROUP BY ALL
