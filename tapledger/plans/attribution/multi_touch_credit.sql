WITH requests AS (${past_activations}), candidates AS (${click_candidates}),
touches AS (
    SELECT c.plan_id, c.click_id = w.click_id AS won, 1 / count(*) OVER (PARTITION BY request_id) AS share
    FROM candidates AS c JOIN (${winning_clicks}) AS w USING (request_id, priority)
)
SELECT plan_id, count(*) AS touch_count, sum(share) AS linear_credit, count(*) FILTER (won) AS last_click_count
FROM touches
GROUP BY plan_id
