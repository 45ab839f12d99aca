WITH counted AS (${accepted_messages})
${merged_retention_stats}
