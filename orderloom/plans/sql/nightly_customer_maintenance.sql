-- Each customer's names after the feed, with statistics and segment.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_num IS NULL THEN 'null_key'
                WHEN length(rtrim(lname, ' ')) > 15 THEN 'lname_too_wide'
                WHEN length(rtrim(fname, ' ')) > 15 THEN 'fname_too_wide'
                WHEN length(rtrim(company, ' ')) > 20 THEN 'company_too_wide' END AS reason
    FROM customer_changes
),
latest AS (
    SELECT DISTINCT ON (customer_num) * FROM checked WHERE reason IS NULL ORDER BY seq DESC
),
next_customers AS (
    SELECT * FROM customers ANTI JOIN latest USING (customer_num)
    UNION ALL
    SELECT customer_num, latest.fname, latest.lname, latest.company,
           address1, address2, city, state, zipcode, phone, status
    FROM latest LEFT JOIN customers USING (customer_num)
),
people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM next_customers
),
stats AS (
    SELECT customer_num, count(DISTINCT order_num) AS order_count,
           max(order_date) AS last_order_date, count(DISTINCT stock_num) AS distinct_types
    FROM people
    LEFT JOIN sales_orders USING (customer_num)
    LEFT JOIN order_lines USING (order_num)
    GROUP BY customer_num
),
spend AS (
    SELECT customer_num, sum(quantity * unit_price) AS spend
    FROM sales_orders JOIN order_lines USING (order_num)
    GROUP BY ALL
)
SELECT customer_num, lname, fname, company, order_count, last_order_date, distinct_types,
       CASE WHEN state = 'CA' THEN 'home' WHEN spend > 999 THEN 'high' ELSE 'low' END AS segment
FROM people JOIN stats USING (customer_num) LEFT JOIN spend USING (customer_num)
