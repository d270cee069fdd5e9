-- The distinct purchase permissions that no order has used.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
permissions AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM purchase_permissions
)
SELECT customer_num, manu_code, stock_num FROM permissions
EXCEPT
SELECT customer_num, manu_code, stock_num FROM lines JOIN sales_orders USING (order_num)
