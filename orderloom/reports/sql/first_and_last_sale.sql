-- The date, buyer and price of each product's first and last sale.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
)
SELECT DISTINCT stock_num, manu_code,
       first_value(order_date) OVER in_time AS first_date,
       first_value(customer_num) OVER in_time AS first_customer,
       first_value(unit_price) OVER in_time AS first_price,
       last_value(order_date) OVER in_time AS last_date,
       last_value(customer_num) OVER in_time AS last_customer,
       last_value(unit_price) OVER in_time AS last_price
FROM lines JOIN sales_orders USING (order_num)
WHERE stock_num IS NOT NULL AND manu_code IS NOT NULL AND order_date IS NOT NULL
WINDOW in_time AS (
    PARTITION BY stock_num, manu_code
    ORDER BY order_date, order_num, item_num NULLS FIRST, unit_price NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
