-- uses: dim_product
WITH m AS (
  SELECT product_id, product_category_name, 'weight_g' AS measure, CAST(product_weight_g AS DOUBLE) AS value FROM dim_product
  UNION ALL
  SELECT product_id, product_category_name, 'volume_cm3',
         CAST(product_length_cm AS DOUBLE) * CAST(product_height_cm AS DOUBLE) * CAST(product_width_cm AS DOUBLE) FROM dim_product
),
q AS (SELECT product_category_name, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM m WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT m.product_id, m.measure, m.product_category_name, m.value, q.q1, q.q3
FROM m JOIN q ON m.product_category_name IS NOT DISTINCT FROM q.product_category_name AND m.measure = q.measure
WHERE m.value IS NOT NULL AND (m.value < q.q1 - 3 * (q.q3 - q.q1) OR m.value > q.q3 + 3 * (q.q3 - q.q1)
      OR (m.measure = 'weight_g' AND m.value = 0))
