-- Rows, nulls and distinct values of each column of the cleaned base tables.
WITH people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM customers
),
lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
makers AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM manufacturers
),
cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM people)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM catalog)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_types' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_types)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'manufacturers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM makers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
