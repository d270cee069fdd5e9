-- Every version of each customer's names and company.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_num IS NULL THEN 'null_key'
                WHEN length(rtrim(lname, ' ')) > 15 THEN 'lname_too_wide'
                WHEN length(rtrim(fname, ' ')) > 15 THEN 'fname_too_wide'
                WHEN length(rtrim(company, ' ')) > 20 THEN 'company_too_wide' END AS reason
    FROM customer_changes
),
states AS (
    SELECT customer_num, lname, fname, company, seq FROM checked WHERE reason IS NULL
    UNION ALL
    SELECT customer_num, lname, fname, company, NULL FROM customers
),
opening AS (
    SELECT * FROM states
    QUALIFY [lname, fname, company] IS DISTINCT FROM
            lag([lname, fname, company]) OVER (PARTITION BY customer_num ORDER BY seq NULLS FIRST)
)
SELECT customer_num, row_number() OVER in_order AS version_num, lname, fname, company,
       seq AS from_seq, lead(seq) OVER in_order AS to_seq
FROM opening
WINDOW in_order AS (PARTITION BY customer_num ORDER BY seq NULLS FIRST)
