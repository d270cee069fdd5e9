-- Rows whose status is not one that their table allows.
SELECT 'customers' AS table_name, customer_num::VARCHAR AS row_key, status
FROM customers WHERE upper(rtrim(status, ' ')) <> 'P'
UNION ALL
SELECT 'products', stock_num || '|' || manu_code, status
FROM products WHERE upper(rtrim(status, ' ')) <> 'A'
UNION ALL
SELECT 'price_history', history_id::VARCHAR, status
FROM price_history WHERE upper(rtrim(status, ' ')) NOT IN ('A', 'I')
