-- uses: sold_lines
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, revenue, items, orders
FROM (SELECT seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS items,
             count(DISTINCT order_id) AS orders FROM sold_lines GROUP BY 1)
QUALIFY rank <= 10
