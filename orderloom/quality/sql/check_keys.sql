-- Null and repeated values of the keys that three tables ought to have.
WITH permissions AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM purchase_permissions
),
offered AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM catalog_inserts
),
keys AS (
    SELECT 'order_lines' AS table_name, [order_num::VARCHAR, item_num::VARCHAR] AS parts
    FROM order_lines
    UNION ALL
    SELECT 'purchase_permissions', [customer_num::VARCHAR, manu_code, stock_num::VARCHAR]
    FROM permissions
    UNION ALL
    SELECT 'catalog_inserts', [stock_num::VARCHAR, manu_code] FROM offered
)
SELECT table_name, array_to_string([coalesce(part, 'null') FOR part IN parts], '|') AS key_value,
       if(list_count(parts) < len(parts), 'null_key', 'duplicate_key') AS reason, row_count
FROM (SELECT table_name, parts, count(*) AS row_count FROM keys GROUP BY ALL)
WHERE reason = 'null_key' OR row_count > 1
