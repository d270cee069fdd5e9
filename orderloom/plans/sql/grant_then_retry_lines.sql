-- The lines of the refused batches that the feed of granted permissions puts in order.
WITH permissions AS (
    SELECT customer_num, manu_code, stock_num, true AS held_before FROM purchase_permissions
    UNION ALL
    SELECT customer_num, manu_code, stock_num, false FROM permission_grants
),
granted AS (
    SELECT customer_num, upper(rtrim(manu_code, ' ')) AS manu_code, stock_num,
           bool_or(held_before) AS held_before
    FROM permissions GROUP BY ALL
)
SELECT seq, batch_id, order_num, item_num, stock_num, manu_code, quantity, unit_price
FROM (SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM incoming_lines)
LEFT JOIN sales_orders USING (order_num)
LEFT JOIN granted USING (customer_num, manu_code, stock_num)
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY bool_and(held_before IS NOT NULL) OVER batch AND NOT bool_and(held_before) OVER batch
