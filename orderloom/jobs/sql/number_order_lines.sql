-- The order lines, numbered from 1 in the order of their own values.
SELECT row_number() OVER in_order AS line_id, *
FROM order_lines
WINDOW in_order AS (
    ORDER BY order_num NULLS FIRST, item_num NULLS FIRST, stock_num NULLS FIRST,
             manu_code NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST
)
