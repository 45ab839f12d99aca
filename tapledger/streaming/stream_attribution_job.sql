WITH stored AS (FROM base_stats), counted AS (${accepted_on_arrival})
SELECT app_id, plan_id, coalesce(stat_date, active_day + retention_days - 1, pay_date) AS stat_date,
    coalesce(sum(launch_count), 0)::BIGINT AS launch_count, coalesce(sum(active_count), 0)::BIGINT AS active_count,
    coalesce(sum(reg_count), 0)::BIGINT AS reg_count, coalesce(sum(retention_count), 0)::BIGINT AS retention_count,
    coalesce(sum(pay_count), 0)::BIGINT AS pay_count, coalesce(sum(pay_amount), 0)::DECIMAL(18, 2) AS pay_amount
FROM ((${merged_base_stats}) UNION ALL BY NAME (${merged_retention_stats}) UNION ALL BY NAME (${merged_pay_stats}))
GROUP BY 1, 2, 3
