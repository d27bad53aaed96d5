-- uses: silver, typed_lines
SELECT * FROM typed_lines WHERE order_id IN (SELECT order_id FROM silver)
