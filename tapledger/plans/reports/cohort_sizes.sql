-- The activations of each plan and day.
SELECT app_id, plan_id, stat_date, sum(active_count) AS size FROM base_stats GROUP BY ALL
