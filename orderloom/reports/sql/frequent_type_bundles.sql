-- Sets of two to four product types that at least 0.5% of orders hold.
WITH contents AS (
    SELECT DISTINCT order_num, stock_num FROM order_lines
    WHERE order_num IS NOT NULL AND stock_num IS NOT NULL
),
baskets AS (
    SELECT count(DISTINCT order_num) FROM contents
),
singles AS (
    SELECT order_num, stock_num::VARCHAR AS bundle, stock_num FROM contents
    QUALIFY count(*) OVER (PARTITION BY stock_num) * 200 >= (FROM baskets)
),
pairs AS (
    SELECT order_num, held.bundle || ',' || singles.stock_num AS bundle, singles.stock_num
    FROM singles AS held JOIN singles USING (order_num)
    WHERE singles.stock_num > held.stock_num
    QUALIFY count(*) OVER (PARTITION BY held.bundle, singles.stock_num) * 200 >= (FROM baskets)
),
triples AS (
    SELECT order_num, held.bundle || ',' || singles.stock_num AS bundle, singles.stock_num
    FROM pairs AS held JOIN singles USING (order_num)
    WHERE singles.stock_num > held.stock_num
    QUALIFY count(*) OVER (PARTITION BY held.bundle, singles.stock_num) * 200 >= (FROM baskets)
),
quadruples AS (
    SELECT order_num, held.bundle || ',' || singles.stock_num AS bundle, singles.stock_num
    FROM triples AS held JOIN singles USING (order_num)
    WHERE singles.stock_num > held.stock_num
    QUALIFY count(*) OVER (PARTITION BY held.bundle, singles.stock_num) * 200 >= (FROM baskets)
)
SELECT bundle, len(string_split(bundle, ','))::INT AS type_count, count(*) AS order_count
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY bundle
