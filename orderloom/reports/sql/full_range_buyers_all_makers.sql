-- For each maker, the customers who bought its whole range.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
listed AS (
    SELECT stock_num, manu_code, count(*) OVER (PARTITION BY manu_code) AS range_size FROM catalog
)
SELECT manu_code, customer_num, range_size, sum(quantity)::BIGINT AS units
FROM lines
JOIN listed USING (stock_num, manu_code)
JOIN sales_orders USING (order_num)
JOIN customers USING (customer_num)
GROUP BY manu_code, customer_num, range_size
HAVING count(DISTINCT stock_num) = range_size
