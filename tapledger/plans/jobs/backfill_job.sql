WITH device_events AS (${decode_messages}),
known AS (FROM (${cached_states}) WHERE false),
stored AS (FROM base_stats WHERE false),
counted AS (${accepted_events})
${merged_base_stats}
