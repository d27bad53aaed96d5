WITH k AS (
  SELECT 'order_extract' AS table_name, order_id AS key_value, count(*) AS rows, count(DISTINCT (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)) AS distinct_rows
  FROM order_extract GROUP BY 2
  UNION ALL
  SELECT 'order_line_extract', CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN NULL ELSE order_id || '|' || order_item_id END, count(*),
         count(DISTINCT (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value))
  FROM order_line_extract GROUP BY 2
  UNION ALL
  SELECT 'customer_extract', customer_id, count(*), count(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
  FROM customer_extract GROUP BY 2
  UNION ALL
  SELECT 'product_extract', product_id, count(*), count(DISTINCT (product_id, product_category_name, product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
  FROM product_extract GROUP BY 2
  UNION ALL
  SELECT 'seller_extract', seller_id, count(*), count(DISTINCT (seller_id, seller_zip_code_prefix, seller_city, seller_state))
  FROM seller_extract GROUP BY 2
  UNION ALL
  SELECT 'category_translation', product_category_name, count(*), count(DISTINCT (product_category_name, product_category_name_english))
  FROM category_translation GROUP BY 2
)
SELECT table_name, key_value, rows, distinct_rows FROM k WHERE key_value IS NULL OR rows > 1
