WITH payloads AS (
  SELECT "timestamp" AS t, CASE WHEN trim(fixed) LIKE '{%}' AND json_valid(fixed) AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
  FROM (SELECT "timestamp", regexp_replace(decode(value), ':(\s*)NaN(\s*)([,}])', ':\1null\2\3', 'g') AS fixed FROM order_feed)),
fields AS (SELECT t, j, unnest(json_keys(j)) AS field FROM payloads WHERE j IS NOT NULL),
typed AS (SELECT t, field, json_type(j, '$."' || field || '"') AS kind, json_extract_string(j, '$."' || field || '"') AS v FROM fields),
kinds AS (SELECT DISTINCT t, field, row_number() OVER () AS n, CASE WHEN kind = 'NULL' OR v IN ('NaN', '"NaN"') THEN 'missing' WHEN kind = 'VARCHAR' THEN 'text' WHEN kind = 'BOOLEAN' THEN 'boolean'
                 WHEN kind = 'OBJECT' THEN 'object' WHEN kind = 'ARRAY' THEN 'list' ELSE 'number' END AS value_kind FROM typed),
declared AS (SELECT unnest(['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                            'order_delivered_customer_date', 'order_estimated_delivery_date', 'source', 'ingestion_timestamp']) AS field)
SELECT field, value_kind, field IN (FROM declared) AS declared, count(*) AS records, min(t) AS first_seen, max(t) AS last_seen FROM kinds GROUP BY field, value_kind
UNION ALL SELECT field, 'absent', true, 0, NULL, NULL FROM declared WHERE field NOT IN (SELECT field FROM kinds)
