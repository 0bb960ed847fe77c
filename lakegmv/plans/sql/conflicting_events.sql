-- Keys with two or more different valid events at the same arrival instant.
SELECT * FROM (
  SELECT 'purchase' AS source_table, purchase_id AS event_key, transaction_datetime, count(DISTINCT p) AS versions
  FROM purchase p WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
  GROUP BY purchase_id, transaction_datetime
  UNION ALL
  SELECT 'product_item', prod_item_id, transaction_datetime, count(DISTINCT i)
  FROM product_item i WHERE prod_item_id IS NOT NULL AND purchase_value > 0
  GROUP BY prod_item_id, transaction_datetime
  UNION ALL
  SELECT 'purchase_extra_info', purchase_id, transaction_datetime, count(DISTINCT x)
  FROM purchase_extra_info x WHERE purchase_id IS NOT NULL
  GROUP BY purchase_id, transaction_datetime)
WHERE versions >= 2
