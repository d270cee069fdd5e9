-- Customers grouped by chains of equal phones or equal addresses.
WITH RECURSIVE contacts AS (
    SELECT customer_num, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper_case,
           nullif(translate(trim(company, ' '), upper_case, lower(upper_case)), '') AS company,
           nullif(translate(trim(address1, ' '), upper_case, lower(upper_case)), '') AS address1,
           nullif(translate(trim(zipcode, ' '), upper_case, lower(upper_case)), '') AS zipcode
    FROM customers
),
links AS (
    SELECT a.customer_num AS one, b.customer_num AS other
    FROM contacts a JOIN contacts b USING (phone) WHERE regexp_matches(phone, '[1-9]')
    UNION
    SELECT a.customer_num, b.customer_num
    FROM contacts a JOIN contacts b USING (company, address1, zipcode)
),
reached AS (
    SELECT customer_num, customer_num AS one FROM customers
    UNION
    SELECT customer_num, other FROM reached JOIN links USING (one)
)
SELECT customer_num, min(one) AS group_num, count(*) AS group_size FROM reached GROUP BY ALL
