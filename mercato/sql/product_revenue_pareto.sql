-- uses: sold_lines
WITH p AS (SELECT product_id, CAST(sum(price) AS DECIMAL(18,2)) AS revenue FROM sold_lines WHERE price IS NOT NULL GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total FROM p)
SELECT rank, product_id, revenue, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM r WHERE cum - revenue < 0.8 * total
