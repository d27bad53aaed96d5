-- uses: silver, dim_customer, customer_versions
SELECT s.order_id, d.customer_unique_id, s.order_purchase_timestamp, v.customer_id AS known_customer_id, v.customer_zip_code_prefix AS customer_zip_code,
       v.customer_city, v.customer_state, v.valid_from
FROM silver s LEFT JOIN dim_customer d USING (customer_id)
LEFT JOIN customer_versions v ON v.customer_unique_id = d.customer_unique_id AND v.valid_from <= s.order_purchase_timestamp AND v.ends > s.order_purchase_timestamp
QUALIFY row_number() OVER (PARTITION BY s.order_id ORDER BY v.valid_from DESC NULLS LAST, v.customer_id) = 1
