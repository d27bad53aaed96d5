SELECT order_id, CAST(count(*) AS INTEGER) AS total_items,
       CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount,
       CAST(sum(TRY_CAST(trim(freight_value) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_freight
FROM order_line_extract GROUP BY order_id
