WITH r AS (
  SELECT customer_city AS raw FROM customer_extract WHERE customer_city IS NOT NULL UNION ALL SELECT seller_city FROM seller_extract WHERE seller_city IS NOT NULL),
names AS (SELECT strip_accents(lower(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS name, count(*) AS n FROM r GROUP BY 1),
near AS (SELECT a.name, a.n, b.name AS other, b.n AS other_n FROM names a JOIN names b ON levenshtein(a.name, b.name) = 1)
SELECT name AS city_key, arg_min(other, (-other_n, other)) AS suggested_city, any_value(n) AS city_rows, max(other_n) AS suggested_rows, count(*) AS neighbours
FROM near GROUP BY name HAVING max(other_n) > any_value(n)
