-- uses: silver
WITH parsed AS (
  SELECT CASE WHEN j IS NULL THEN NULL
              WHEN json_extract_string(j, '$.order_id') IN ('NaN', '"NaN"') THEN NULL
              ELSE json_extract_string(j, '$.order_id') END AS order_id
  FROM (SELECT CASE WHEN fixed IS NOT NULL AND trim(fixed) LIKE '{%}' AND json_valid(fixed)
                    AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
        FROM (SELECT regexp_replace(decode(value), ':(\s*)NaN(\s*)([,}])', ':\1null\2\3', 'g') AS fixed FROM order_feed))
),
c AS (SELECT count(*) AS landed_rows, count(*) FILTER (WHERE order_id IS NULL) AS no_order_id_rows,
             count(DISTINCT order_id) AS after_dedup FROM parsed),
w AS (SELECT count(*) AS written_rows FROM silver)
SELECT landed_rows, no_order_id_rows, after_dedup,
       landed_rows - no_order_id_rows - after_dedup AS duplicates_removed,
       after_dedup - written_rows AS dropped_no_customer, written_rows
FROM c, w
