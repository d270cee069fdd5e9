-- The history entries that raising the catalogue's prices by 10% makes.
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
SELECT (SELECT coalesce(max(history_id), 0) FROM price_history)
           + row_number() OVER (ORDER BY stock_num, manu_code) AS history_id,
       stock_num, manu_code, TIMESTAMP '2026-04-01' AS changed_at, 'loader' AS changed_by,
       unit_price AS old_price, new_price::DECIMAL(6, 2) AS new_price, 'A' AS status
FROM proposed WHERE NOT refused AND proposed.new_price <> unit_price
