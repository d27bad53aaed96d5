-- uses: sold_lines, fact_orders
SELECT purchase_date, seller_id, rank, revenue FROM (
  SELECT purchase_date, seller_id, revenue,
         CAST(dense_rank() OVER (PARTITION BY purchase_date ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(timezone('UTC', f.order_purchase_timestamp) AS DATE) AS purchase_date, l.seller_id,
               CAST(sum(l.price) AS DECIMAL(18,2)) AS revenue
        FROM sold_lines l JOIN fact_orders f ON l.order_id = f.order_id
        WHERE l.price IS NOT NULL AND f.order_purchase_timestamp IS NOT NULL
        GROUP BY 1, 2)
) WHERE rank <= 3
