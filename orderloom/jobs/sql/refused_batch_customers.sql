-- Each customer's offending and held lines in each refused batch.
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
SELECT batch_id, customer_num, count(reason) AS offending_lines,
       count(*) - count(reason) AS held_lines,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS refused_value
FROM judged
WHERE batch_id IN (SELECT batch_id FROM judged WHERE reason IS NOT NULL)
GROUP BY ALL
