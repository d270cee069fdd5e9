-- The period in which each logged price was in force.
WITH history AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM price_history
),
active AS (
    SELECT * FROM history
    WHERE stock_num IS NOT NULL AND manu_code IS NOT NULL AND changed_at IS NOT NULL
      AND coalesce(status, 'A') NOT IN ('I', 'i')
),
periods AS (
    SELECT history_id, stock_num, manu_code, new_price, changed_at FROM active
    QUALIFY history_id = max(history_id) OVER (PARTITION BY stock_num, manu_code, changed_at)
)
SELECT history_id, stock_num, manu_code, new_price AS unit_price, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY stock_num, manu_code ORDER BY changed_at) AS valid_to
FROM periods
