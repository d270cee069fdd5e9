-- Orders, last order date and types bought per customer.
WITH stats AS (
    SELECT customer_num, count(DISTINCT order_num) AS order_count,
           max(order_date) AS last_order_date, count(DISTINCT stock_num) AS distinct_types
    FROM customers
    LEFT JOIN sales_orders USING (customer_num)
    LEFT JOIN order_lines USING (order_num)
    GROUP BY customer_num
)
SELECT * FROM stats
