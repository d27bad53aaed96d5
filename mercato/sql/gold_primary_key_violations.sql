-- uses: dim_customer, dim_product, dim_seller, fact_orders, silver
WITH k AS (
  SELECT 'dim_customer' AS table_name, customer_id AS key_value FROM dim_customer
  UNION ALL SELECT 'dim_product', product_id FROM dim_product
  UNION ALL SELECT 'dim_seller', seller_id FROM dim_seller
  UNION ALL SELECT DISTINCT 'dim_date', CAST(CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS VARCHAR)
    FROM silver WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL SELECT 'fact_orders', order_id FROM fact_orders
)
SELECT table_name, key_value, count(*) AS rows FROM k
GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1
