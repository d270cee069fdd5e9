-- Incoming lines, those not permitted, and their value per day and maker.
WITH incoming AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM incoming_lines
),
permissions AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM purchase_permissions
),
granted AS (
    SELECT DISTINCT *, true AS permitted FROM permissions
),
judged AS (
    SELECT incoming.*, customer_num,
           CASE WHEN sales_orders.order_num IS NULL THEN 'unknown_order'
                WHEN customer_num IS NULL THEN 'no_customer'
                WHEN permitted IS NULL THEN 'not_permitted' END AS reason
    FROM incoming
    LEFT JOIN sales_orders USING (order_num)
    LEFT JOIN granted USING (customer_num, manu_code, stock_num)
)
SELECT entered_at::DATE AS entry_date, manu_code, count(*) AS line_count,
       count(reason) AS violation_count, sum(quantity * unit_price)::DECIMAL(18, 2) AS offered_value
FROM judged WHERE entered_at IS NOT NULL
GROUP BY ALL
