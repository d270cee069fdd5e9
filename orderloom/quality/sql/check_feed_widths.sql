-- Feed values that exceed their declared width or number range.
WITH sizes (table_name, seq, column_name, found, low, high) AS (
    SELECT 'customer_changes', seq, 'lname', length(rtrim(lname, ' ')), 0, 15
    FROM customer_changes
    UNION SELECT 'customer_changes', seq, 'fname', length(rtrim(fname, ' ')), 0, 15
    FROM customer_changes
    UNION SELECT 'customer_changes', seq, 'company', length(rtrim(company, ' ')), 0, 20
    FROM customer_changes
    UNION SELECT 'catalog_inserts', seq, 'description', length(rtrim(description, ' ')), 0, 15
    FROM catalog_inserts
    UNION SELECT 'catalog_inserts', seq, 'manu_code', length(rtrim(manu_code, ' ')), 0, 3
    FROM catalog_inserts
    UNION SELECT 'catalog_inserts', seq, 'manu_name', length(rtrim(manu_name, ' ')), 0, 15
    FROM catalog_inserts
    UNION SELECT 'incoming_lines', seq, 'manu_code', length(rtrim(manu_code, ' ')), 0, 3
    FROM incoming_lines
    UNION SELECT 'incoming_lines', seq, 'item_num', item_num, -32768, 32767
    FROM incoming_lines
    UNION SELECT 'incoming_lines', seq, 'quantity', quantity, -32768, 32767
    FROM incoming_lines
)
SELECT table_name, seq, column_name, found FROM sizes WHERE found NOT BETWEEN low AND high
