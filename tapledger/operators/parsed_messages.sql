-- Each message once, with its payload's JSON object as text, or null if it has none.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM (SELECT DISTINCT * FROM device_messages)
), objects AS (
    SELECT * EXCLUDE (text), CASE
        WHEN NOT regexp_matches(text, '^\s*\{') THEN NULL
        WHEN json_valid(text) THEN text
        -- Text may follow the object, so try every closing brace as its end.
        ELSE [text[1:i] FOR i IN range(1, length(text) + 1) IF text[i] = '}' AND json_valid(text[1:i])][1]
    END AS body
    FROM texts
)
SELECT * FROM objects
