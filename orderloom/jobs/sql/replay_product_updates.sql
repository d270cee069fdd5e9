-- The products after all update statements of the feed.
WITH catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
images AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM product_updates
),
deciding AS (
    SELECT * FROM images
    QUALIFY statement_id = max(statement_id) OVER (PARTITION BY stock_num, manu_code)
),
next_products AS (
    SELECT * FROM catalog ANTI JOIN deciding USING (stock_num, manu_code)
    UNION ALL
    SELECT stock_num, manu_code, deciding.unit_price, deciding.unit_code, status
    FROM deciding LEFT JOIN catalog USING (stock_num, manu_code)
    WHERE side = 'after'
)
SELECT * FROM next_products
