SELECT seller_id, seller_zip_code_prefix AS seller_zip_code, seller_city, seller_state
FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix ASC NULLS FIRST,
           seller_city ASC NULLS FIRST, seller_state ASC NULLS FIRST) AS rn
  FROM seller_extract
) WHERE rn = 1
