WITH r0 AS (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST, updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1),
r AS (SELECT * FROM r0 WHERE NOT coalesce(is_deleted, false))
SELECT count(*) AS reviews, count(*) FILTER (WHERE length(trim(review_comment_message)) > 0) AS with_comment,
  count(*) FILTER (WHERE length(trim(review_comment_title)) > 0) AS with_title, avg(review_score) AS avg_score FROM r
