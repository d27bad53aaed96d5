-- uses: silver
SELECT order_status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share,
       count(order_approved_at) AS with_approval, count(order_delivered_carrier_date) AS with_carrier,
       count(order_delivered_customer_date) AS with_delivery
FROM silver GROUP BY order_status
