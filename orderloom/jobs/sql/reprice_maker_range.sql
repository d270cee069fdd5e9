-- The catalogue after repricing the makers from HSK to NRG by 10%.
WITH lines AS (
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
proposed AS (
    SELECT *, round(unit_price * if(tier = 'high', 1.08, 1.10), 2) AS new_price,
           coalesce(abs(new_price) > 9999.99, false) AS overflowed,
           bool_or(overflowed) OVER (PARTITION BY manu_code) AS refused
    FROM tiered
)
SELECT stock_num, manu_code, unit_price, unit_code, if(repriced, 'A', status) AS status,
       if(repriced, new_price, NULL)::DECIMAL(6, 2) AS list_price
FROM (SELECT *, manu_code BETWEEN 'HSK' AND 'NRG' AND NOT refused AS repriced FROM proposed)
