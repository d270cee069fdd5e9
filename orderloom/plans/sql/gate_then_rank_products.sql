-- The product ranking over stored and admitted lines, with the lines that each gained.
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
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
makers AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM manufacturers
),
large_makers AS (
    SELECT * FROM makers
    WHERE manu_code IN (SELECT manu_code FROM catalog GROUP BY ALL HAVING count(*) >= 10)
),
all_lines AS (
    SELECT *, false AS added FROM lines
    UNION ALL
    SELECT * EXCLUDE (seq, batch_id), true FROM admitted
)
SELECT stock_num, manu_code, description, manu_name,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(*) FILTER (added) AS added_lines
FROM all_lines JOIN product_types USING (stock_num) JOIN large_makers USING (manu_code)
GROUP BY ALL
