SELECT p.product_id, p.product_category_name, t.english AS product_category_name_english,
       TRY_CAST(trim(p.product_weight_g) AS FLOAT) AS product_weight_g,
       TRY_CAST(trim(p.product_length_cm) AS FLOAT) AS product_length_cm,
       TRY_CAST(trim(p.product_height_cm) AS FLOAT) AS product_height_cm,
       TRY_CAST(trim(p.product_width_cm) AS FLOAT) AS product_width_cm
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_category_name ASC NULLS FIRST,
           product_name_length ASC NULLS FIRST, product_description_length ASC NULLS FIRST,
           product_photos_qty ASC NULLS FIRST, product_weight_g ASC NULLS FIRST, product_length_cm ASC NULLS FIRST,
           product_height_cm ASC NULLS FIRST, product_width_cm ASC NULLS FIRST) AS rn
  FROM product_extract
) p
LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS english
           FROM category_translation GROUP BY 1) t
  ON p.product_category_name = t.product_category_name
WHERE p.rn = 1
