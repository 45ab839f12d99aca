WITH aged AS (
    SELECT *, least(greatest(max(pay_date) OVER () - active_date + 1, 1), 30)::INT AS known_days FROM pay_stats
), to_date AS (
    SELECT app_id, plan_id, active_date, known_days, n,
        coalesce(sum(pay_amount) FILTER (pay_days BETWEEN 1 AND n), 0) AS amount,
        coalesce(sum(pay_amount) FILTER (pay_days BETWEEN 1 AND n + 1), 0) AS next_amount
    FROM (SELECT *, unnest(range(1, 31)) AS n FROM aged)
    GROUP BY ALL
), factors AS (
    SELECT app_id, n, sum(next_amount)::DOUBLE / sum(amount)::DOUBLE AS factor
    FROM to_date WHERE known_days > n
    GROUP BY ALL
    HAVING sum(amount) > 0
)
SELECT app_id, plan_id, active_date, known_days, (max(amount) FILTER (n = known_days))::DECIMAL(18, 2) AS known_amount,
    known_amount::DOUBLE * coalesce(product(factor) FILTER (n >= known_days), 1) AS forecast_amount
FROM to_date LEFT JOIN factors USING (app_id, n)
GROUP BY app_id, plan_id, active_date, known_days
