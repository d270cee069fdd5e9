-- Units per product for the best-selling and the worst-selling maker.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
makers AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM manufacturers
),
extremes AS (
    SELECT manu_code FROM lines GROUP BY manu_code
    QUALIFY row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, manu_code NULLS FIRST) = 1
         OR row_number() OVER (ORDER BY sum(quantity) NULLS FIRST, manu_code NULLS FIRST) = 1
),
sold AS (
    SELECT manu_code, stock_num, sum(quantity)::BIGINT AS units FROM lines GROUP BY ALL
)
SELECT manu_code, manu_name, stock_num, description, units
FROM sold
JOIN extremes USING (manu_code)
JOIN makers USING (manu_code)
JOIN product_types USING (stock_num)
WHERE units > 2
ORDER BY manu_code DESC, units DESC
