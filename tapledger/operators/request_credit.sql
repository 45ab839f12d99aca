-- Every row of `requests` with the click that `winners` names for it, or as organic.
SELECT request_id, coalesce(w.match_key, 'organic') AS match_key, w.click_id,
    coalesce(w.plan_id, '0') AS plan_id, coalesce(w.channel_id, '0') AS channel_id
FROM requests LEFT JOIN winners AS w USING (request_id)
