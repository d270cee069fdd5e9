-- Prices after twelve repricings by 10%, each maker stopping at its first overflow.
WITH RECURSIVE lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
tiered AS (
    SELECT catalog.*, if(units >= 500, 'high', 'low') AS tier
    FROM catalog
    LEFT JOIN (SELECT stock_num, manu_code, sum(quantity) AS units FROM lines GROUP BY ALL)
        USING (stock_num, manu_code)
),
steps AS (
    SELECT stock_num, manu_code, tier, unit_price::DECIMAL(12, 2) AS price, 0 AS step FROM tiered
    UNION ALL
    SELECT stock_num, manu_code, tier, round(price * if(tier = 'high', 1.08, 1.10), 2), step + 1
    FROM steps WHERE step < 12
),
last_steps AS (
    SELECT manu_code, coalesce(min(step) FILTER (abs(price) > 9999.99) - 1, 12) AS step
    FROM steps GROUP BY manu_code
)
SELECT stock_num, manu_code, tier, price::DECIMAL(6, 2) AS final_price, step AS rounds_applied
FROM steps JOIN last_steps USING (manu_code, step)
