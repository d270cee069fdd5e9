-- Revenue and units per product, for makers that list at least ten products.
WITH lines AS (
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
ranking AS (
    SELECT stock_num, manu_code, description, manu_name,
           sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units
    FROM lines JOIN product_types USING (stock_num) JOIN large_makers USING (manu_code)
    GROUP BY ALL
)
SELECT * FROM ranking ORDER BY revenue DESC NULLS LAST
