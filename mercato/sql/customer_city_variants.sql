WITH r AS (
  SELECT customer_city AS raw, 1 AS c, 0 AS s FROM customer_extract WHERE customer_city IS NOT NULL
  UNION ALL SELECT seller_city, 0, 1 FROM seller_extract WHERE seller_city IS NOT NULL
),
g AS (SELECT raw, sum(c) AS c, sum(s) AS s FROM r GROUP BY raw),
k AS (SELECT *, strip_accents(lower(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS city_key FROM g)
SELECT city_key, count(*) AS raw_variants, CAST(sum(c) AS BIGINT) AS customer_rows, CAST(sum(s) AS BIGINT) AS seller_rows,
       arg_min(raw, (-(c + s), raw)) AS most_common_raw
FROM k GROUP BY city_key
