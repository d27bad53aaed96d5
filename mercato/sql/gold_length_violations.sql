-- uses: fact_orders, dim_product, dim_seller, dim_customer
WITH v AS (
  SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE length(customer_id) > 50) AS violations, max(length(customer_id)) AS max_length FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'customer_unique_id', count(*) FILTER (WHERE length(customer_unique_id) > 50), max(length(customer_unique_id)) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'customer_zip_code', count(*) FILTER (WHERE length(customer_zip_code) > 10), max(length(customer_zip_code)) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'customer_city', count(*) FILTER (WHERE length(customer_city) > 100), max(length(customer_city)) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'customer_state', count(*) FILTER (WHERE length(customer_state) > 5), max(length(customer_state)) FROM dim_customer
  UNION ALL SELECT 'dim_product', 'product_id', count(*) FILTER (WHERE length(product_id) > 50), max(length(product_id)) FROM dim_product
  UNION ALL SELECT 'dim_product', 'product_category_name', count(*) FILTER (WHERE length(product_category_name) > 100), max(length(product_category_name)) FROM dim_product
  UNION ALL SELECT 'dim_product', 'product_category_name_english', count(*) FILTER (WHERE length(product_category_name_english) > 100), max(length(product_category_name_english)) FROM dim_product
  UNION ALL SELECT 'dim_seller', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 50), max(length(seller_id)) FROM dim_seller
  UNION ALL SELECT 'dim_seller', 'seller_zip_code', count(*) FILTER (WHERE length(seller_zip_code) > 10), max(length(seller_zip_code)) FROM dim_seller
  UNION ALL SELECT 'dim_seller', 'seller_city', count(*) FILTER (WHERE length(seller_city) > 100), max(length(seller_city)) FROM dim_seller
  UNION ALL SELECT 'dim_seller', 'seller_state', count(*) FILTER (WHERE length(seller_state) > 5), max(length(seller_state)) FROM dim_seller
  UNION ALL SELECT 'fact_orders', 'order_id', count(*) FILTER (WHERE length(order_id) > 50), max(length(order_id)) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50), max(length(customer_id)) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'order_status', count(*) FILTER (WHERE length(order_status) > 20), max(length(order_status)) FROM fact_orders
  UNION ALL SELECT 'fact_order_items', 'order_id', count(*) FILTER (WHERE length(order_id) > 50), max(length(order_id)) FROM order_line_extract
  UNION ALL SELECT 'fact_order_items', 'product_id', count(*) FILTER (WHERE length(product_id) > 50), max(length(product_id)) FROM order_line_extract
  UNION ALL SELECT 'fact_order_items', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 50), max(length(seller_id)) FROM order_line_extract
)
SELECT table_name, column_name, violations, CAST(max_length AS INTEGER) AS max_length FROM v WHERE violations > 0
