-- Purchases of the customers who bought every type that HSK and NRG list.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
range_types AS (
    SELECT DISTINCT stock_num FROM catalog WHERE manu_code IN ('HSK', 'NRG')
),
purchases AS (
    SELECT customer_num, lname, manu_code, stock_num, sum(quantity)::BIGINT AS units
    FROM lines JOIN sales_orders USING (order_num) JOIN customers USING (customer_num)
    WHERE manu_code IN ('HSK', 'NRG')
    GROUP BY ALL
),
missing AS (
    SELECT customer_num, unnest((SELECT list(stock_num) FROM range_types)) AS stock_num
    FROM purchases
    EXCEPT
    SELECT customer_num, stock_num FROM purchases
)
SELECT * FROM purchases ANTI JOIN missing USING (customer_num)
ORDER BY customer_num, units DESC NULLS LAST
