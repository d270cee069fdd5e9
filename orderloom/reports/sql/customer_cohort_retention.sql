-- Per monthly cohort of new customers and month since, who ordered and what they spent.
WITH taken AS (
    SELECT order_num, customer_num, date_trunc('month', order_date)::DATE AS month,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_num))::DATE AS cohort_month
    FROM sales_orders SEMI JOIN customers USING (customer_num)
    WHERE order_date IS NOT NULL
),
active AS (
    SELECT cohort_month, month, count(DISTINCT customer_num) AS customers,
           count(DISTINCT order_num) AS orders, sum(quantity * unit_price) AS value
    FROM taken LEFT JOIN order_lines USING (order_num) GROUP BY ALL
),
calendar AS (
    SELECT cohort_month, customers AS cohort_size,
           unnest(generate_series(month, (SELECT max(month) FROM taken), INTERVAL 1 MONTH))::DATE AS month
    FROM active WHERE month = cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       coalesce(customers, 0) AS active_customers, coalesce(orders, 0) AS order_count,
       active_customers / cohort_size AS retention, coalesce(value, 0)::DECIMAL(18, 2) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month)::DECIMAL(18, 2)
           AS cumulative_revenue
FROM calendar LEFT JOIN active USING (cohort_month, month)
