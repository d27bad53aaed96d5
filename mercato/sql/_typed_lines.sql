SELECT order_id, product_id, seller_id, TRY_CAST(trim(order_item_id) AS INTEGER) AS item_sequence,
       TRY_CAST(trim(price) AS DECIMAL(18,2)) AS price,
       TRY_CAST(trim(freight_value) AS DECIMAL(18,2)) AS freight_value
FROM order_line_extract
