-- uses: silver, dim_customer, dim_product, dim_seller, typed_lines, feed_records
WITH items AS (
  SELECT l.order_id, list({'item_sequence': l.item_sequence, 'product_id': l.product_id, 'category': p.product_category_name_english, 'seller_id': l.seller_id,
                           'seller_state': s.seller_state, 'price': l.price, 'freight_value': l.freight_value}
                          ORDER BY l.item_sequence NULLS FIRST, l.product_id NULLS FIRST, p.product_category_name_english NULLS FIRST, l.seller_id NULLS FIRST,
                          s.seller_state NULLS FIRST, l.price NULLS FIRST, l.freight_value NULLS FIRST) AS lines
  FROM typed_lines l LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_seller s ON s.seller_id = l.seller_id GROUP BY l.order_id),
steps AS (SELECT *, lag(order_status) OVER w AS before, row_number() OVER w AS n FROM feed_records WINDOW w AS (PARTITION BY order_id ORDER BY kafka_timestamp, part, off)),
history AS (SELECT order_id, list({'order_status': order_status, 'entered_at': kafka_timestamp} ORDER BY n) AS history
            FROM steps WHERE n = 1 OR before IS DISTINCT FROM order_status GROUP BY order_id)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_city, c.customer_state, coalesce(i.lines, []) AS lines, h.history
FROM silver o LEFT JOIN dim_customer c USING (customer_id) LEFT JOIN items i ON i.order_id = o.order_id LEFT JOIN history h ON h.order_id = o.order_id
