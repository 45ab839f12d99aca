-- Of `candidates`, each request's latest click on its strongest key.
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY priority, click_ts DESC, click_id DESC) = 1
