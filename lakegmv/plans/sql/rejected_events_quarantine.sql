-- Every rejected row with the first rule it breaks.
SELECT 'purchase' AS source_table,
       CASE WHEN purchase_id IS NULL THEN 'purchase_id_null'
            WHEN order_date IS NULL THEN 'order_date_null'
            ELSE 'purchase_status_null' END AS reason,
       purchase_id AS event_key, transaction_datetime
FROM purchase WHERE purchase_id IS NULL OR order_date IS NULL OR purchase_status IS NULL
UNION ALL
SELECT 'product_item',
       CASE WHEN prod_item_id IS NULL THEN 'prod_item_id_null'
            WHEN purchase_value IS NULL THEN 'purchase_value_null'
            ELSE 'purchase_value_not_positive' END,
       prod_item_id, transaction_datetime
FROM product_item WHERE prod_item_id IS NULL OR purchase_value IS NULL OR purchase_value <= 0
UNION ALL
SELECT 'purchase_extra_info', 'purchase_id_null', purchase_id, transaction_datetime
FROM purchase_extra_info WHERE purchase_id IS NULL
