-- The customers after the valid changes of the feed.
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
)
SELECT * FROM next_customers
