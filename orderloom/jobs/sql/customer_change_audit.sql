-- One numbered entry per valid change, telling inserts from modifications.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_num IS NULL THEN 'null_key'
                WHEN length(rtrim(lname, ' ')) > 15 THEN 'lname_too_wide'
                WHEN length(rtrim(fname, ' ')) > 15 THEN 'fname_too_wide'
                WHEN length(rtrim(company, ' ')) > 20 THEN 'company_too_wide' END AS reason
    FROM customer_changes
)
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq,
       if(seq = min(seq) OVER (PARTITION BY customer_num)
          AND customer_num NOT IN (SELECT customer_num FROM customers), 'I', 'M') AS operation,
       customer_num, lname, fname, NULL::VARCHAR AS company
FROM checked
WHERE reason IS NULL
