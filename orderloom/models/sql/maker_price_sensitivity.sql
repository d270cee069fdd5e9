-- Per maker, the slope of log quantity on log price within its products.
WITH lines AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM order_lines
),
centred AS (
    SELECT stock_num, manu_code, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           min(unit_price) OVER product < max(unit_price) OVER product AS varied
    FROM lines
    WHERE stock_num IS NOT NULL AND manu_code IS NOT NULL AND quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY stock_num, manu_code)
)
SELECT manu_code, count(*) AS line_count, count(DISTINCT stock_num) AS product_count,
       if(bool_or(varied), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY manu_code
