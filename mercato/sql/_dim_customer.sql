SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS customer_zip_code, customer_city, customer_state
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id ASC NULLS FIRST,
           customer_zip_code_prefix ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST) AS rn
  FROM customer_extract
) WHERE rn = 1
