WITH forms AS (
    SELECT os, coalesce(channel_id, '0') AS channel_id, match_key,
        CASE match_key
            WHEN 'imei' THEN imei WHEN 'oaid' THEN oaid WHEN 'androidid' THEN androidid
            WHEN 'mac' THEN mac WHEN 'idfa' THEN idfa ELSE external_ip
        END AS value,
        CASE
            WHEN NOT regexp_matches(coalesce(value, ''), '[^0:. -]') THEN 'void'
            WHEN regexp_full_match(value, '__\w+__|\{\w+\}') THEN 'macro'
            WHEN match_key = 'external_ip' THEN IF(value LIKE '%,%', 'chain', 'clean')
            WHEN regexp_full_match(value, '[0-9a-f]{32}') THEN 'clean'
            WHEN regexp_full_match(value, '[0-9a-fA-F]{32}') THEN 'upper_case'
            ELSE 'raw'
        END AS form
    FROM (${all_clicks}) JOIN (${match_keys}) USING (os)
)
SELECT os, channel_id, match_key, count(*) AS click_count, count(*) FILTER (form = 'clean') AS clean_count,
    count(*) FILTER (form = 'void') AS void_count, count(*) FILTER (form = 'macro') AS macro_count,
    count(*) FILTER (form = 'raw') AS raw_count, count(*) FILTER (form = 'upper_case') AS upper_case_count,
    count(*) FILTER (form = 'chain') AS chain_count, clean_count / click_count AS clean_share
FROM forms
GROUP BY os, channel_id, match_key
