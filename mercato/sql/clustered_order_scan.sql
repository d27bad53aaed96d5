-- uses: silver, dim_customer
WITH o AS (SELECT order_id, customer_unique_id, order_purchase_timestamp, order_status FROM silver LEFT JOIN dim_customer USING (customer_id)),
busiest AS (SELECT customer_unique_id AS id FROM o WHERE customer_unique_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
found AS (SELECT *, order_purchase_timestamp >= TIMESTAMPTZ '2022-11-01 00:00:00+00' AND order_purchase_timestamp < TIMESTAMPTZ '2022-12-01 00:00:00+00' AS in_period,
                 customer_unique_id = (SELECT id FROM busiest) AS of_person FROM o)
SELECT 'period' AS lookup, * EXCLUDE (in_period, of_person) FROM found WHERE in_period
UNION ALL SELECT 'person', * EXCLUDE (in_period, of_person) FROM found WHERE of_person
UNION ALL SELECT 'both', * EXCLUDE (in_period, of_person) FROM found WHERE in_period AND of_person
