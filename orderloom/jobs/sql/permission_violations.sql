-- The incoming lines that are not permitted, with customer, cause and message.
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
SELECT seq, batch_id, order_num, stock_num, manu_code, customer_num, reason,
       'Customer ' || customer_num || ' may not buy product '
           || coalesce(stock_num::VARCHAR, 'null') || '|' || coalesce(manu_code, 'null') AS message
FROM judged WHERE reason IS NOT NULL
