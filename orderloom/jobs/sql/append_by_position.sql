-- Revenue and units per product, from the stored and from the incoming order lines.
WITH lines AS (
    SELECT 'order_lines' AS source_table, stock_num, manu_code, quantity, unit_price FROM order_lines
    UNION ALL
    SELECT 'incoming_lines', stock_num, manu_code, quantity, unit_price FROM incoming_lines
)
SELECT source_table, stock_num AS product_type, upper(rtrim(manu_code, ' ')) AS maker,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units
FROM lines GROUP BY ALL
