-- Entries that do not start from the price that the entry before left.
WITH history AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM price_history
)
SELECT history_id, stock_num, manu_code, changed_at, old_price,
       lag(history_id) OVER in_time AS previous_id, lag(new_price) OVER in_time AS expected_price
FROM history
WHERE stock_num IS NOT NULL AND manu_code IS NOT NULL AND changed_at IS NOT NULL
WINDOW in_time AS (PARTITION BY stock_num, manu_code ORDER BY changed_at, history_id)
QUALIFY previous_id IS NOT NULL AND old_price IS DISTINCT FROM expected_price
