-- Each product's price at the start of 2024.
WITH catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
history AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM price_history
),
active AS (
    SELECT * FROM history
    WHERE stock_num IS NOT NULL AND manu_code IS NOT NULL AND changed_at IS NOT NULL
      AND coalesce(status, 'A') NOT IN ('I', 'i')
),
first_entries AS (
    SELECT DISTINCT ON (stock_num, manu_code) stock_num, manu_code, history_id, old_price
    FROM active ORDER BY changed_at, history_id
),
in_force AS (
    SELECT DISTINCT ON (stock_num, manu_code) stock_num, manu_code, history_id, new_price
    FROM active WHERE changed_at <= TIMESTAMP '2024-01-01' ORDER BY changed_at DESC, history_id DESC
)
SELECT stock_num, manu_code, unit_price AS current_price,
       CASE WHEN in_force.history_id IS NOT NULL THEN new_price
            WHEN first_entries.history_id IS NOT NULL THEN old_price
            ELSE unit_price END AS past_price,
       coalesce(in_force.history_id, first_entries.history_id) AS history_id
FROM catalog
LEFT JOIN in_force USING (stock_num, manu_code)
LEFT JOIN first_entries USING (stock_num, manu_code)
