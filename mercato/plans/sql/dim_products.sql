WITH c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false))
SELECT p.product_id, p.product_category_name, coalesce(t.product_category_name_english, p.product_category_name) AS category_english,
  product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photos_qty
FROM c_products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
