-- uses: silver
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS d
      FROM silver WHERE order_purchase_timestamp IS NOT NULL)
