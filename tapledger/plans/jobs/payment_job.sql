WITH counted AS (${accepted_messages})
${merged_pay_stats}
