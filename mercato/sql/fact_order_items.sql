-- uses: typed_lines
SELECT order_id, product_id, seller_id, item_sequence, price, freight_value FROM typed_lines
