-- Each row of `keyed` once per match key whose value is not void.
SELECT *, CASE match_key
    WHEN 'imei' THEN imei WHEN 'oaid' THEN oaid WHEN 'androidid' THEN androidid
    WHEN 'mac' THEN mac WHEN 'idfa' THEN idfa ELSE external_ip
END AS key_value
FROM keyed JOIN (${match_keys}) USING (os)
WHERE regexp_matches(key_value, '[^0:. -]')
