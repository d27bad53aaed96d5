WITH loads AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
               FROM (SELECT DISTINCT extracted_at FROM customer_snapshots)),
rows AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST,
                               customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn FROM customer_snapshots),
kept AS (SELECT *, n - row_number() OVER (PARTITION BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state ORDER BY n) AS island
         FROM rows JOIN loads USING (extracted_at) WHERE rn = 1)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, min(extracted_at) AS valid_from,
       arg_max(coalesce(next_at, 'infinity'), n) AS ends, row_number() OVER (PARTITION BY customer_id ORDER BY min(extracted_at))::INTEGER AS version
FROM kept GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, island
