-- The clicks of both platforms.
SELECT 1 AS os, * RENAME (imei_md5 AS imei, oaid_md5 AS oaid, androidid_md5 AS androidid, mac_md5 AS mac)
FROM android_click_log
UNION ALL BY NAME
SELECT 2 AS os, * RENAME (idfa_md5 AS idfa) FROM ios_click_log
