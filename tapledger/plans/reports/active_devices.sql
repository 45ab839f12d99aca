WITH launches AS (SELECT DISTINCT appid, device_key, day FROM (${device_log_rows}) WHERE log_kind = 'launch'),
dates AS (SELECT DISTINCT appid, day AS activity_date FROM launches)
SELECT appid, activity_date, count(DISTINCT device_key) FILTER (day = activity_date) AS dau,
    count(DISTINCT device_key) FILTER (day > activity_date - 7) AS wau, count(DISTINCT device_key) AS mau,
    dau / mau AS stickiness
FROM dates JOIN launches USING (appid)
WHERE day BETWEEN activity_date - 29 AND activity_date
GROUP BY appid, activity_date
