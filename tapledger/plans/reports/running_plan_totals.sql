SELECT DISTINCT app_id, plan_id, stat_date,
    coalesce(sum(launch_count) OVER to_date, 0)::BIGINT AS launches_to_date,
    coalesce(sum(active_count) OVER to_date, 0)::BIGINT AS activations_to_date,
    coalesce(sum(reg_count) OVER to_date, 0)::BIGINT AS regs_to_date
FROM base_stats
WINDOW to_date AS (PARTITION BY app_id, plan_id ORDER BY stat_date)
