-- The customer changes that cannot be applied, each with its first fault.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_num IS NULL THEN 'null_key'
                WHEN length(rtrim(lname, ' ')) > 15 THEN 'lname_too_wide'
                WHEN length(rtrim(fname, ' ')) > 15 THEN 'fname_too_wide'
                WHEN length(rtrim(company, ' ')) > 20 THEN 'company_too_wide' END AS reason
    FROM customer_changes
)
SELECT * FROM checked WHERE reason IS NOT NULL
