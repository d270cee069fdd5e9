-- Demand per product type, state and calendar month.
WITH people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM customers
)
SELECT stock_num, state, date_trunc('month', order_date)::DATE AS month_start,
       count(DISTINCT customer_num) AS customer_count, count(DISTINCT order_num) AS order_count,
       sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM order_lines JOIN sales_orders USING (order_num) JOIN people USING (customer_num)
WHERE stock_num IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
