-- The newest valid event of each key on each day it arrived.
SELECT 'purchase' AS source_table, purchase_id AS event_key, transaction_date, max(transaction_datetime) AS transaction_datetime
FROM purchase
WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
GROUP BY purchase_id, transaction_date
UNION ALL
SELECT 'product_item' AS source_table, prod_item_id AS event_key, transaction_date, max(transaction_datetime) AS transaction_datetime
FROM product_item
WHERE prod_item_id IS NOT NULL AND purchase_value > 0
GROUP BY prod_item_id, transaction_date
UNION ALL
SELECT 'purchase_extra_info' AS source_table, purchase_id AS event_key, transaction_date, max(transaction_datetime) AS transaction_datetime
FROM purchase_extra_info
WHERE purchase_id IS NOT NULL
GROUP BY purchase_id, transaction_date
