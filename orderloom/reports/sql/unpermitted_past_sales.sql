-- Per customer, the stored lines that today's permissions do not cover.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
permissions AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM purchase_permissions
),
granted AS (
    SELECT DISTINCT *, true AS permitted FROM permissions
)
SELECT customer_num, count(*) AS line_count,
       count(*) FILTER (permitted IS NULL) AS unpermitted_lines,
       count(DISTINCT order_num) FILTER (permitted IS NULL) AS unpermitted_orders,
       (sum(quantity * unit_price) FILTER (permitted IS NULL))::DECIMAL(18, 2) AS unpermitted_value
FROM lines
JOIN sales_orders USING (order_num)
LEFT JOIN granted USING (customer_num, manu_code, stock_num)
WHERE customer_num IS NOT NULL
GROUP BY customer_num
HAVING unpermitted_lines > 0
