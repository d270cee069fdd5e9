-- For each foreign key, the rows that are null or point to nothing.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
makers AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM manufacturers
),
permissions AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM purchase_permissions
),
history AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM price_history
),
foreign_keys (child_table, parent_table) AS (
    VALUES
        ('sales_orders', 'customers'),
        ('purchase_permissions', 'customers'),
        ('order_lines', 'sales_orders'),
        ('products', 'product_types'),
        ('products', 'manufacturers'),
        ('order_lines', 'products'),
        ('purchase_permissions', 'products'),
        ('price_history', 'products')
),
pointers (child_table, parent_table, key, is_row) AS (
    SELECT 'sales_orders', 'customers', customer_num::VARCHAR, 1 FROM sales_orders
    UNION ALL
    SELECT 'purchase_permissions', 'customers', customer_num::VARCHAR, 1 FROM permissions
    UNION ALL
    SELECT 'order_lines', 'sales_orders', order_num::VARCHAR, 1 FROM lines
    UNION ALL
    SELECT 'products', 'product_types', stock_num::VARCHAR, 1 FROM catalog
    UNION ALL
    SELECT 'products', 'manufacturers', manu_code, 1 FROM catalog
    UNION ALL
    SELECT 'order_lines', 'products', stock_num || '|' || manu_code, 1 FROM lines
    UNION ALL
    SELECT 'purchase_permissions', 'products', stock_num || '|' || manu_code, 1 FROM permissions
    UNION ALL
    SELECT 'price_history', 'products', stock_num || '|' || manu_code, 1 FROM history
),
parents (parent_table, key, found) AS (
    SELECT 'customers', customer_num::VARCHAR, 1 FROM customers
    UNION SELECT 'sales_orders', order_num::VARCHAR, 1 FROM sales_orders
    UNION SELECT 'product_types', stock_num::VARCHAR, 1 FROM product_types
    UNION SELECT 'manufacturers', manu_code, 1 FROM makers
    UNION SELECT 'products', stock_num || '|' || manu_code, 1 FROM catalog
)
SELECT child_table, parent_table, count(is_row) AS row_count,
       count(is_row) FILTER (key IS NULL) AS null_rows,
       count(key) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NULL) AS orphan_keys
FROM foreign_keys
LEFT JOIN pointers USING (child_table, parent_table)
LEFT JOIN parents USING (parent_table, key)
GROUP BY ALL
