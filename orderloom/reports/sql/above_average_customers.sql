-- Repeat customers in zip area 94 whose average order beats the overall average.
WITH spend AS (
    SELECT customer_num, sum(quantity * unit_price) AS spend,
           count(DISTINCT order_num) AS order_count
    FROM sales_orders JOIN order_lines USING (order_num)
    GROUP BY ALL
)
SELECT customer_num, lname, fname, spend::DECIMAL(18, 2) AS total_spend, order_count,
       (SELECT count(*) FROM sales_orders) AS all_orders
FROM customers JOIN spend USING (customer_num)
WHERE starts_with(zipcode, '94') AND order_count >= 2
  AND spend * (SELECT count(DISTINCT order_num) FROM order_lines)
      > order_count * (SELECT sum(quantity * unit_price) FROM order_lines)
