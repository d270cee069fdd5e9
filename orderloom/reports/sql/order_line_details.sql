-- Every order line with its order, customer, type, maker and catalogue price.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
makers AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM manufacturers
),
people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM customers
)
SELECT lines.*, order_date, sales_orders.customer_num, state, description, manu_name,
       catalog.unit_price AS catalog_price,
       (quantity * lines.unit_price)::DECIMAL(18, 2) AS line_value
FROM lines
LEFT JOIN sales_orders USING (order_num)
LEFT JOIN people USING (customer_num)
LEFT JOIN product_types USING (stock_num)
LEFT JOIN makers USING (manu_code)
LEFT JOIN catalog USING (stock_num, manu_code)
