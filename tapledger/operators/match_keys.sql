-- The match keys of each platform by priority.
SELECT * FROM (
    VALUES (1, 1, 'imei'), (1, 2, 'oaid'), (1, 3, 'androidid'), (1, 4, 'mac'), (1, 5, 'external_ip'),
        (2, 1, 'external_ip'), (2, 2, 'idfa')
) AS keys (os, priority, match_key)
