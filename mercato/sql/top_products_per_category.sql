-- uses: sold_lines, dim_product
SELECT category, rank, product_id, units, revenue FROM (
  SELECT category, product_id, units, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT p.product_category_name_english AS category, l.product_id, count(*) AS units,
               CAST(coalesce(sum(l.price), 0) AS DECIMAL(18,2)) AS revenue
        FROM sold_lines l LEFT JOIN dim_product p ON l.product_id = p.product_id
        WHERE p.product_category_name_english IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5
