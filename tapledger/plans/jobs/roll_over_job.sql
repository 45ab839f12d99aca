WITH stored AS (FROM base_stats), counted AS (${accepted_messages}),
table_rows (table_name, is_before, is_after) AS (
    SELECT log_kind || '_log', true, true FROM (${all_log_rows})
    UNION ALL SELECT kind || '_log', false, true FROM counted
    UNION ALL SELECT 'active_log', false, true FROM counted WHERE is_new = 1
    UNION ALL SELECT 'device_cache', outcome != 'inserted', true FROM (${upsert_device_cache})
    UNION ALL SELECT 'base_stats', true, false FROM base_stats
    UNION ALL SELECT 'base_stats', false, true FROM (${merged_base_stats})
    UNION ALL SELECT 'retention_stats', true, false FROM retention_stats
    UNION ALL SELECT 'retention_stats', false, true FROM (${merged_retention_stats})
    UNION ALL SELECT 'pay_stats', true, false FROM pay_stats
    UNION ALL SELECT 'pay_stats', false, true FROM (${merged_pay_stats})
    -- Empty tables are listed too.
    UNION ALL SELECT unnest([
        'active_log', 'launch_log', 'reg_log', 'pay_log', 'device_cache', 'base_stats', 'retention_stats', 'pay_stats'
    ]), false, false
)
SELECT table_name, count(*) FILTER (is_before) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM table_rows
GROUP BY table_name
