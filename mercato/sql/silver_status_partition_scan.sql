-- uses: silver
SELECT nullif(order_status, '') AS order_status, count(*) AS orders FROM silver GROUP BY 1
