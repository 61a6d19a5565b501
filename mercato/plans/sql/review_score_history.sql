WITH r AS (SELECT review_id, updated_at, max(review_score) AS review_score FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(review_score) OVER (PARTITION BY review_id ORDER BY updated_at) AS prev FROM r),
e AS (SELECT review_id, arg_min(review_score, updated_at) AS first_score, arg_max(review_score, updated_at) AS last_score FROM r GROUP BY 1),
g AS (SELECT * FROM s WHERE prev IS NULL OR prev <> review_score)
SELECT g.review_id, g.review_score, g.updated_at AS valid_from, lead(g.updated_at) OVER (PARTITION BY g.review_id ORDER BY g.updated_at) AS valid_to,
  lead(g.updated_at) OVER (PARTITION BY g.review_id ORDER BY g.updated_at) IS NULL AS is_current, e.first_score, e.last_score
FROM g JOIN e USING (review_id)
