-- uses: sold_lines, dim_product
SELECT category, items, revenue, freight,
       CASE WHEN revenue <> 0 THEN CAST(freight AS DOUBLE) / CAST(revenue AS DOUBLE) END AS freight_ratio
FROM (SELECT p.product_category_name_english AS category, count(*) AS items,
             CAST(coalesce(sum(l.price) FILTER (WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(l.freight_value) FILTER (WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL), 0) AS DECIMAL(18,2)) AS freight
      FROM sold_lines l LEFT JOIN dim_product p ON l.product_id = p.product_id GROUP BY 1)
