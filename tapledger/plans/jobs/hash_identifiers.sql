WITH usable AS (
    SELECT log_id, [
        CASE WHEN regexp_matches(id, '[^0:. -]') THEN id END
        FOR id IN [imei_md5, oaid_md5, androidid_md5, mac_md5, uuid_md5, idfa_md5]
    ] AS ids
    FROM launch_log
), hashed AS (
    SELECT *, [CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{32}') THEN lower(id) ELSE md5(id) END
        FOR id IN ids] AS digests
    FROM usable
)
SELECT log_id, digests[1] AS imei_md5, digests[2] AS oaid_md5, digests[3] AS androidid_md5,
    digests[4] AS mac_md5, digests[5] AS uuid_md5, digests[6] AS idfa_md5,
    len([id FOR id IN ids IF NOT regexp_full_match(id, '[0-9a-fA-F]{32}')])::INT AS hashed_count
FROM hashed
