-- The lines and batches that each missing permission keeps in quarantine.
WITH incoming AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM incoming_lines
),
permissions AS (
    SELECT * REPLACE (upper(rtrim(manu_code, ' ')) AS manu_code) FROM purchase_permissions
),
granted AS (
    SELECT DISTINCT *, true AS permitted FROM permissions
),
judged AS (
    SELECT incoming.*, customer_num,
           CASE WHEN sales_orders.order_num IS NULL THEN 'unknown_order'
                WHEN customer_num IS NULL THEN 'no_customer'
                WHEN permitted IS NULL THEN 'not_permitted' END AS reason
    FROM incoming
    LEFT JOIN sales_orders USING (order_num)
    LEFT JOIN granted USING (customer_num, manu_code, stock_num)
),
batches AS (
    SELECT batch_id, sum(quantity * unit_price) AS value,
           count(DISTINCT (customer_num, manu_code, stock_num)) FILTER (reason IS NOT NULL) AS needs
    FROM judged GROUP BY batch_id
),
needs AS (
    SELECT batch_id, customer_num, manu_code, stock_num, count(*) AS lines
    FROM judged
    WHERE reason = 'not_permitted' AND manu_code IS NOT NULL AND stock_num IS NOT NULL
    GROUP BY ALL
)
SELECT customer_num, manu_code, stock_num, sum(lines)::BIGINT AS offending_lines,
       count(*) AS blocked_batches, count(*) FILTER (batches.needs = 1) AS freed_batches,
       (sum(value) FILTER (batches.needs = 1))::DECIMAL(18, 2) AS freed_value
FROM needs JOIN batches USING (batch_id)
GROUP BY ALL
