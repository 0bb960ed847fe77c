-- Rows received and rejected per log and arrival day.
SELECT 'purchase' AS source_table, transaction_date, count(*) AS received,
       count(*) FILTER (WHERE purchase_id IS NULL OR order_date IS NULL OR purchase_status IS NULL) AS rejected
FROM purchase GROUP BY transaction_date
UNION ALL
SELECT 'product_item', transaction_date, count(*),
       count(*) FILTER (WHERE prod_item_id IS NULL OR purchase_value IS NULL OR purchase_value <= 0)
FROM product_item GROUP BY transaction_date
UNION ALL
SELECT 'purchase_extra_info', transaction_date, count(*), count(*) FILTER (WHERE purchase_id IS NULL)
FROM purchase_extra_info GROUP BY transaction_date
