-- The earlier clicks of each row of `requests` that lie within seven days.
SELECT * FROM (${earlier_clicks}) WHERE age_seconds <= 7 * 86400
