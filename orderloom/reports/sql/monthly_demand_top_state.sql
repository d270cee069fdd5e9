-- Monthly demand for ranked products in the state with most customers.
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
),
large_makers AS (
    SELECT * FROM makers
    WHERE manu_code IN (SELECT manu_code FROM catalog GROUP BY ALL HAVING count(*) >= 10)
),
top_state AS (
    SELECT state FROM people WHERE state IS NOT NULL
    GROUP BY state ORDER BY count(*) DESC, state LIMIT 1
)
SELECT stock_num, description, month(order_date)::INT AS month, customer_num,
       lname || ', ' || fname AS customer_name, count(DISTINCT order_num) AS order_count,
       sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM lines
JOIN sales_orders USING (order_num)
JOIN people USING (customer_num)
JOIN top_state USING (state)
JOIN product_types USING (stock_num)
JOIN large_makers USING (manu_code)
GROUP BY ALL
ORDER BY month NULLS FIRST, description NULLS FIRST, units DESC NULLS LAST
