WITH stored AS (FROM base_stats), counted AS (FROM (${accepted_messages}) WHERE kind = 'launch')
${merged_base_stats}
