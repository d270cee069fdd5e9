-- The price history with the entries from before 2023 marked inactive.
SELECT * REPLACE (if(changed_at < TIMESTAMP '2023-01-01', 'I', status) AS status)
FROM price_history
