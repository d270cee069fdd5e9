-- The outcome of each incoming line when an order within a batch is the unit of failure.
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
SELECT seq, batch_id, order_num,
       CASE WHEN reason IS NOT NULL THEN 'offending'
            WHEN count(reason) OVER (PARTITION BY batch_id, order_num) > 0 THEN 'held'
            ELSE 'accepted' END AS outcome
FROM judged
