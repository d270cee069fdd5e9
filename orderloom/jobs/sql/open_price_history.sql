-- The price history with an opening entry for each product that had none.
WITH catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
history AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM price_history
)
SELECT * FROM history
UNION ALL
SELECT (SELECT coalesce(max(history_id), 0) FROM price_history)
           + row_number() OVER (ORDER BY stock_num, manu_code),
       stock_num, manu_code, TIMESTAMP '2026-04-01', 'loader', NULL, unit_price, 'A'
FROM catalog ANTI JOIN history USING (stock_num, manu_code)
