WITH c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
held AS (SELECT DISTINCT order_id, coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM c_order_items LEFT JOIN c_products p USING (product_id)
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
terms AS (SELECT category, unnest(regexp_extract_all(strip_accents(lower(review_comment_message)), '\p{L}+')) AS term
  FROM c_order_reviews JOIN held USING (order_id) WHERE review_score IN (1, 2)),
uses AS (SELECT category, term, count(*) AS uses FROM terms WHERE length(term) >= 3 AND term NOT IN (
  'ainda', 'ate', 'com', 'como', 'das', 'dos', 'ela', 'ele', 'essa', 'esse', 'esta', 'este', 'foi', 'isso', 'mais', 'mas', 'meu', 'minha', 'muito', 'nao', 'nas', 'nos', 'para', 'pela', 'pelo', 'por', 'que', 'sem', 'ser', 'seu', 'sua', 'tambem', 'tem', 'uma', 'voce') GROUP BY ALL)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY uses DESC, term) AS INTEGER) AS term_rank, term, uses
FROM uses QUALIFY term_rank <= 20
