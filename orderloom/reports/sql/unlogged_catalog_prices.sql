-- Products whose present price is not the last one logged.
WITH catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
history AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM price_history
),
last_entries AS (
    SELECT DISTINCT ON (stock_num, manu_code) * FROM history
    WHERE changed_at IS NOT NULL ORDER BY changed_at DESC, history_id DESC
)
SELECT stock_num, manu_code, unit_price, changed_at, history_id, new_price AS logged_price
FROM catalog JOIN last_entries USING (stock_num, manu_code)
WHERE unit_price IS DISTINCT FROM new_price
