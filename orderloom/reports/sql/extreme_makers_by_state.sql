-- The best-selling and the worst-selling maker of each state and year.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM customers
),
totals AS (
    SELECT state, year(order_date)::INT AS order_year, manu_code, sum(quantity)::BIGINT AS units
    FROM lines JOIN sales_orders USING (order_num) JOIN people USING (customer_num)
    WHERE manu_code IS NOT NULL AND quantity IS NOT NULL
      AND order_date IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
SELECT state, order_year,
       first(manu_code ORDER BY units DESC, manu_code) AS best_maker, max(units) AS best_units,
       first(manu_code ORDER BY units, manu_code) AS worst_maker, min(units) AS worst_units,
       count(*) AS maker_count
FROM totals
GROUP BY state, order_year
