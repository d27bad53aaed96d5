-- uses: fact_orders, dim_customer
SELECT f.*, c.customer_unique_id, c.customer_state
FROM fact_orders f JOIN dim_customer c ON f.customer_id = c.customer_id
