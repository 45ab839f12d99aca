WITH cohorts AS (
    SELECT app_id, channel_id, stat_date AS active_day, sum(active_count) AS size
    FROM base_stats GROUP BY ALL HAVING size > 0
), finished_days AS (
    SELECT *, unnest(range(2, (SELECT max(stat_date) FROM base_stats) - active_day + 1)) AS retention_days FROM cohorts
), returns AS (
    SELECT app_id, channel_id, active_day, retention_days, sum(retention_count) AS retained
    FROM retention_stats GROUP BY ALL
), points AS (
    SELECT app_id, channel_id, retention_days, sum(retained) / sum(size) AS rate
    FROM finished_days LEFT JOIN returns USING (app_id, channel_id, active_day, retention_days)
    GROUP BY ALL
    HAVING rate > 0
), lines AS (
    SELECT app_id, channel_id, count(*)::INT AS point_count,
        exp(regr_intercept(ln(rate), ln(retention_days - 1))) AS scale,
        regr_slope(ln(rate), ln(retention_days - 1)) AS slope
    FROM points
    GROUP BY ALL
)
SELECT app_id, channel_id, point_count, scale AS day2_rate, scale * 29 ** slope AS day30_rate,
    scale * 89 ** slope AS day90_rate
FROM lines
WHERE point_count >= 3
