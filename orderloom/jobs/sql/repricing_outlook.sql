-- What a repricing by 10% would mean for each maker, and the highest rate that it can take.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
tiered AS (
    SELECT catalog.*, units, if(units >= 500, 'high', 'low') AS tier
    FROM catalog
    LEFT JOIN (SELECT stock_num, manu_code, sum(quantity) AS units FROM lines GROUP BY ALL)
        USING (stock_num, manu_code)
),
proposed AS (
    SELECT *, round(unit_price * if(tier = 'high', 1.08, 1.10), 2) AS new_price,
           nullif((abs(unit_price) * 100)::BIGINT, 0) AS cents,
           -- The highest whole k for which cents * (1 + share * k / 1000) stays below 999999.5.
           (99999949999 - 100000 * cents) // (cents * if(tier = 'high', 80, 100)) AS thousandths
    FROM tiered
)
SELECT manu_code, count(*) AS product_count, count(*) FILTER (tier = 'high') AS high_tier_count,
       coalesce(max(abs(new_price)) > 9999.99, false) AS refused,
       (min(thousandths) * 0.001)::DECIMAL(18, 3) AS highest_rate,
       sum((new_price - unit_price) * units)::DECIMAL(18, 2) AS extra_revenue
FROM proposed
GROUP BY manu_code
