-- Ten makers, picked in turn, whose ranges cover most demand not yet covered.
WITH RECURSIVE catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
offers AS (
    SELECT catalog.manu_code, stock_num, count(*) AS lines
    FROM catalog JOIN order_lines USING (stock_num)
    GROUP BY ALL
),
picks AS (
    SELECT 0 AS pick_num, NULL::VARCHAR AS manu_code, 0::BIGINT AS added_lines,
           []::BIGINT[] AS types
    UNION ALL
    SELECT pick_num + 1, offers.manu_code, sum(lines)::BIGINT, any_value(types) || list(stock_num)
    FROM picks JOIN offers ON pick_num < 10 AND NOT list_contains(types, stock_num)
    GROUP BY pick_num, offers.manu_code
    QUALIFY row_number() OVER (ORDER BY sum(lines) DESC, offers.manu_code) = 1
)
SELECT pick_num, manu_code, added_lines,
       (sum(added_lines) OVER (ORDER BY pick_num))::BIGINT AS covered_lines
FROM picks WHERE pick_num > 0
