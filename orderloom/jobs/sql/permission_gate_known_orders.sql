-- The incoming lines of the batches in which every line of a known order is permitted.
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
SELECT seq, batch_id, order_num, item_num, stock_num, manu_code, quantity, unit_price
FROM judged QUALIFY count(nullif(reason, 'unknown_order')) OVER (PARTITION BY batch_id) = 0
