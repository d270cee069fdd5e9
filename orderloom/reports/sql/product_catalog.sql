-- Products with their type description and maker name.
WITH catalog AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM products
),
makers AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM manufacturers
)
SELECT stock_num, description, manu_code, manu_name, unit_price
FROM catalog JOIN product_types USING (stock_num) JOIN makers USING (manu_code)
