-- uses: sold_lines, dim_seller
SELECT s.seller_state, count(DISTINCT l.seller_id) AS sellers, count(*) AS items,
       CAST(coalesce(sum(l.price), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(l.freight_value), 0) AS DECIMAL(18,2)) AS freight
FROM sold_lines l LEFT JOIN dim_seller s ON l.seller_id = s.seller_id
GROUP BY 1
