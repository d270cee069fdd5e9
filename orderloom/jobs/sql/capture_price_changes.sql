-- The history entries that the old and new images of the product feed make.
WITH images AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM product_updates
)
SELECT (SELECT coalesce(max(history_id), 0) FROM price_history)
           + row_number() OVER (ORDER BY statement_id, stock_num, manu_code) AS history_id,
       stock_num, manu_code, later.updated_at AS changed_at, later.updated_by AS changed_by,
       earlier.unit_price AS old_price, later.unit_price AS new_price, 'A' AS status
FROM images AS earlier JOIN images AS later USING (statement_id, stock_num, manu_code)
WHERE earlier.side = 'before' AND later.side = 'after' AND old_price <> new_price
