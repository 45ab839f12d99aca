WITH stored AS (
    SELECT app_id, plan_id, stat_date, sum(launch_count) AS launches, sum(active_count) AS activations,
        sum(reg_count) AS regs
    FROM base_stats
    GROUP BY ALL
), logged AS (
    SELECT appid AS app_id, plan_id, day AS stat_date, count(*) FILTER (log_kind = 'launch') AS launches,
        count(*) FILTER (log_kind = 'active') AS activations, count(*) FILTER (log_kind = 'reg') AS regs
    FROM (${all_log_rows})
    GROUP BY ALL
)
SELECT app_id, plan_id, stat_date,
    coalesce(s.launches, 0)::BIGINT AS stored_launches, coalesce(l.launches, 0) AS logged_launches,
    coalesce(s.activations, 0)::BIGINT AS stored_activations, coalesce(l.activations, 0) AS logged_activations,
    coalesce(s.regs, 0)::BIGINT AS stored_regs, coalesce(l.regs, 0) AS logged_regs
FROM stored AS s FULL JOIN logged AS l USING (app_id, plan_id, stat_date)
WHERE stored_launches != logged_launches OR stored_activations != logged_activations OR stored_regs != logged_regs
