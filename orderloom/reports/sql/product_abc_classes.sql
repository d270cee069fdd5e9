-- Ranked products classed by their cumulative share of revenue.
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
),
running AS (
    SELECT stock_num, manu_code, revenue, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS cumulative, sum(revenue) OVER () AS whole
    FROM ranking WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, stock_num, manu_code)
)
SELECT stock_num, manu_code, revenue, revenue_rank,
       cumulative::DECIMAL(18, 2) AS cumulative_revenue,
       CASE WHEN (cumulative - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running
