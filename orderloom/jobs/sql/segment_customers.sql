-- Every customer with their segment, or nobody if any value is too wide.
WITH people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM customers
),
spend AS (
    SELECT customer_num, sum(quantity * unit_price) AS spend
    FROM sales_orders JOIN order_lines USING (order_num)
    GROUP BY ALL
),
too_wide AS (
    SELECT * FROM people
    WHERE length(rtrim(fname, ' ')) > 15 OR length(rtrim(lname, ' ')) > 15
       OR length(rtrim(city, ' ')) > 15 OR length(rtrim(company, ' ')) > 20
       OR length(rtrim(address1, ' ')) > 20 OR length(rtrim(address2, ' ')) > 20
       OR length(state) > 2 OR length(rtrim(zipcode, ' ')) > 5 OR length(rtrim(phone, ' ')) > 18
)
SELECT people.* EXCLUDE (status),
       CASE WHEN state = 'CA' THEN 'home' WHEN spend > 999 THEN 'high' ELSE 'low' END AS segment
FROM people LEFT JOIN spend USING (customer_num)
WHERE NOT EXISTS (FROM too_wide)
