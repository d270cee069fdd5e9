-- The history entries for the price changes from each sound catalogue snapshot to the next.
WITH states AS (
    SELECT taken_at, stock_num, upper(rtrim(manu_code, ' ')) AS manu_code, unit_price
    FROM (FROM catalog_snapshots UNION ALL BY NAME FROM products)
),
sound AS (
    SELECT taken_at, row_number() OVER (ORDER BY taken_at NULLS FIRST) AS turn
    FROM states GROUP BY taken_at
    HAVING count(*) = count(DISTINCT stock_num || '|' || manu_code)
),
in_turn AS (
    SELECT states.*, turn FROM states JOIN sound ON states.taken_at IS NOT DISTINCT FROM sound.taken_at
)
SELECT (SELECT coalesce(max(history_id), 0) FROM price_history)
           + row_number() OVER (ORDER BY new.turn, stock_num, manu_code) AS history_id,
       stock_num, manu_code, new.taken_at AS changed_at, 'loader' AS changed_by,
       old.unit_price AS old_price, new.unit_price AS new_price, 'A' AS status
FROM in_turn old JOIN in_turn new USING (stock_num, manu_code)
WHERE new.turn = old.turn + 1 AND old.unit_price <> new.unit_price
