-- uses: sold_lines
WITH s AS (SELECT seller_id, sum(price) AS revenue FROM sold_lines WHERE price IS NOT NULL GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM s)
SELECT (SELECT count(*) FROM s) AS sellers,
       (SELECT seller_id FROM s ORDER BY revenue DESC, seller_id LIMIT 1) AS top_seller_id,
       CAST((SELECT max(revenue) FROM s) AS DOUBLE) / CAST(total AS DOUBLE) AS top_seller_share,
       CAST((SELECT sum(revenue) FROM (SELECT revenue FROM s ORDER BY revenue DESC LIMIT 10)) AS DOUBLE) / CAST(total AS DOUBLE) AS top10_share,
       (SELECT sum(CAST(revenue AS DOUBLE) * CAST(revenue AS DOUBLE)) FROM s) / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) AS hhi
FROM t
