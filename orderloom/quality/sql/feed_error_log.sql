-- The faulty customer changes and incoming lines, with numbers padded to five characters.
WITH granted AS (
    SELECT DISTINCT customer_num, upper(rtrim(manu_code, ' ')) AS maker, stock_num, true AS permitted
    FROM purchase_permissions
),
faults AS (
    SELECT 'customer_changes' AS table_name, seq, customer_num, NULL::BIGINT AS stock_num,
           CASE WHEN customer_num IS NULL THEN 'the change names no customer'
                WHEN length(rtrim(lname, ' ')) > 15 THEN 'the last name is too long'
                WHEN length(rtrim(fname, ' ')) > 15 THEN 'the first name is too long'
                WHEN length(rtrim(company, ' ')) > 20 THEN 'the company name is too long'
           END AS complaint
    FROM customer_changes
    UNION
    SELECT 'incoming_lines', seq, customer_num, stock_num,
           CASE WHEN sales_orders.order_num IS NULL THEN 'the order is missing or unknown'
                WHEN customer_num IS NULL THEN 'the order has no customer'
                WHEN permitted IS NULL THEN 'the customer may not buy this product' END
    FROM (SELECT *, upper(rtrim(manu_code, ' ')) AS maker FROM incoming_lines)
    LEFT JOIN sales_orders USING (order_num)
    LEFT JOIN granted USING (customer_num, maker, stock_num)
)
SELECT table_name, seq, format('{:<5}', customer_num) AS customer_text,
       format('{:<5}', stock_num) AS type_text,
       concat_ws(' | ', 'customer ' || customer_text, 'type ' || type_text, complaint) AS message
FROM faults WHERE complaint IS NOT NULL
