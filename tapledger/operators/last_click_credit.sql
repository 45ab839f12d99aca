-- The credit for every row of `requests` under the default rule.
WITH candidates AS (${click_candidates}), winners AS (${winning_clicks})
${request_credit}
