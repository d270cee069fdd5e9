-- The products after loading the catalogue feed batch by batch.
WITH RECURSIVE catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
offered AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM catalog_inserts
),
checked AS (
    SELECT offered.*, stock_num || '|' || manu_code AS key, catalog.stock_num IS NOT NULL AS listed,
           count(*) OVER (PARTITION BY batch_id, stock_num, manu_code) > 1 AS repeated
    FROM offered LEFT JOIN catalog USING (stock_num, manu_code)
),
sound AS (
    SELECT batch_id, key FROM checked
    QUALIFY NOT bool_or(key IS NULL OR listed OR repeated) OVER (PARTITION BY batch_id)
),
contested AS (
    SELECT later.batch_id, list(earlier.batch_id) AS rivals,
           row_number() OVER (ORDER BY later.batch_id) AS turn
    FROM sound AS later JOIN sound AS earlier USING (key)
    WHERE earlier.batch_id < later.batch_id
    GROUP BY later.batch_id
),
turns AS (
    SELECT 1::BIGINT AS turn, []::BIGINT[] AS lost
    UNION ALL
    SELECT turn + 1, if(list_has_all(lost, rivals), lost, list_append(lost, batch_id))
    FROM turns JOIN contested USING (turn)
),
accepted AS (
    SELECT * FROM checked SEMI JOIN sound USING (batch_id)
    WHERE batch_id NOT IN (SELECT unnest(lost) FROM (FROM turns ORDER BY turn DESC LIMIT 1))
),
next_products AS (
    SELECT * FROM catalog
    UNION ALL
    SELECT stock_num, manu_code, unit_price, NULL, NULL FROM accepted
)
SELECT * FROM next_products
