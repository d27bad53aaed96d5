-- uses: silver, order_totals
SELECT s.order_id, s.customer_id, s.order_status, s.order_purchase_timestamp, s.order_approved_at,
       s.order_delivered_carrier_date, s.order_delivered_customer_date, s.order_estimated_delivery_date,
       t.total_items, t.total_amount, t.total_freight
FROM silver s LEFT JOIN order_totals t ON s.order_id = t.order_id
