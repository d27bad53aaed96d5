-- uses: silver
SELECT CAST(dayofweek(timezone('UTC', order_purchase_timestamp)) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', order_purchase_timestamp)) AS INTEGER) AS hour, count(*) AS orders
FROM silver WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
