-- The statistics of the customers whose orders gained an admitted line.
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
),
admitted AS (
    SELECT seq, batch_id, order_num, item_num, stock_num, manu_code, quantity, unit_price
    FROM judged QUALIFY count(reason) OVER (PARTITION BY batch_id) = 0
),
lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
all_lines AS (
    SELECT *, false AS added FROM lines
    UNION ALL
    SELECT * EXCLUDE (seq, batch_id), true FROM admitted
)
SELECT customer_num, count(DISTINCT order_num) AS order_count, max(order_date) AS last_order_date,
       count(DISTINCT stock_num) AS distinct_types, count(*) FILTER (added) AS added_lines,
       distinct_types - count(DISTINCT stock_num) FILTER (NOT added) AS new_types
FROM customers JOIN sales_orders USING (customer_num) LEFT JOIN all_lines USING (order_num)
GROUP BY customer_num
HAVING added_lines > 0
