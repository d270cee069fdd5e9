-- Each dated order line with the list price of its day and the discount given.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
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
periods AS (
    SELECT history_id, stock_num, manu_code, new_price, changed_at FROM active
    QUALIFY history_id = max(history_id) OVER (PARTITION BY stock_num, manu_code, changed_at)
),
first_entries AS (
    SELECT DISTINCT ON (stock_num, manu_code) stock_num, manu_code, history_id, old_price
    FROM active ORDER BY changed_at, history_id
),
dated AS (
    SELECT lines.*, order_date FROM lines JOIN sales_orders USING (order_num)
    WHERE order_date IS NOT NULL
)
SELECT d.*,
       CASE WHEN p.history_id IS NOT NULL THEN p.new_price
            WHEN f.history_id IS NOT NULL THEN f.old_price ELSE c.unit_price END AS list_price,
       ((list_price - d.unit_price) * d.quantity)::DECIMAL(18, 2) AS discount
FROM dated d
ASOF LEFT JOIN periods p
    ON p.stock_num = d.stock_num AND p.manu_code = d.manu_code
    AND d.order_date::TIMESTAMP >= p.changed_at
LEFT JOIN first_entries f ON f.stock_num = d.stock_num AND f.manu_code = d.manu_code
LEFT JOIN catalog c ON c.stock_num = d.stock_num AND c.manu_code = d.manu_code
