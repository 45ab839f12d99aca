WITH report AS (
    SELECT app_id, channel_id, coalesce(stat_date, pay_date) AS report_date,
        coalesce(sum(launch_count), 0)::BIGINT AS launch_count, coalesce(sum(active_count), 0)::BIGINT AS active_count,
        coalesce(sum(reg_count), 0)::BIGINT AS reg_count, coalesce(sum(pay_count), 0)::BIGINT AS pay_count,
        coalesce(sum(pay_amount), 0)::DECIMAL(18, 2) AS pay_amount
    FROM (FROM base_stats UNION ALL BY NAME FROM pay_stats)
    GROUP BY ALL
)
SELECT *, active_count / nullif(sum(active_count) OVER (PARTITION BY app_id, report_date), 0) AS activation_share
FROM report
