-- All customers marked processed, or all unchanged if any value is too wide.
WITH people AS (
    SELECT * REPLACE (upper(rtrim(state, ' ')) AS state) FROM customers
),
too_wide AS (
    SELECT * FROM people
    WHERE length(rtrim(fname, ' ')) > 15 OR length(rtrim(lname, ' ')) > 15
       OR length(rtrim(city, ' ')) > 15 OR length(rtrim(company, ' ')) > 20
       OR length(rtrim(address1, ' ')) > 20 OR length(rtrim(address2, ' ')) > 20
       OR length(state) > 2 OR length(rtrim(zipcode, ' ')) > 5 OR length(rtrim(phone, ' ')) > 18
)
SELECT * REPLACE (if(EXISTS (FROM too_wide), status, 'P') AS status) FROM customers
