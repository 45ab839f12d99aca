-- The last value of every top-level field of every message in `parsed`.
SELECT msg_id, field.key AS name, arg_max_null(field.value ->> '$', field.id) AS value
FROM parsed, json_each(parsed.body) AS field
GROUP BY ALL
