-- uses: sold_lines
WITH b AS (SELECT DISTINCT order_id, product_id FROM sold_lines WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / n.n AS support, orders * n.n / (pa.c * pb.c) AS lift
FROM pairs JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b, n
WHERE orders >= 3
