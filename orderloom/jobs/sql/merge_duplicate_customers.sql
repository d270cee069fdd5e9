-- What each customer has once the records of a firm are merged into its lowest one.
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
),
survivors AS (
    SELECT customer_num, min(one) AS survivor FROM reached GROUP BY ALL
),
ordered AS (
    SELECT survivor, count(*) AS orders, count(*) FILTER (customer_num <> survivor) AS moved
    FROM sales_orders JOIN survivors USING (customer_num) GROUP BY ALL
),
permitted AS (
    SELECT survivor, count(DISTINCT (upper(rtrim(manu_code, ' ')), stock_num)) AS permissions
    FROM purchase_permissions JOIN survivors USING (customer_num) GROUP BY ALL
)
SELECT survivor AS customer_num, records - 1 AS merged_customers, coalesce(orders, 0) AS order_count,
       coalesce(moved, 0) AS moved_orders, coalesce(permissions, 0) AS permission_count
FROM (SELECT survivor, count(*) AS records FROM survivors GROUP BY ALL)
LEFT JOIN ordered USING (survivor)
LEFT JOIN permitted USING (survivor)
