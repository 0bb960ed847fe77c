-- Valid rows, keys and superseded rows per log.
SELECT source_table, valid_rows, current_keys, valid_rows - current_keys AS superseded FROM (
  SELECT 'purchase' AS source_table, count(*) AS valid_rows, count(DISTINCT purchase_id) AS current_keys
  FROM purchase WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
  UNION ALL
  SELECT 'product_item', count(*), count(DISTINCT prod_item_id)
  FROM product_item WHERE prod_item_id IS NOT NULL AND purchase_value > 0
  UNION ALL
  SELECT 'purchase_extra_info', count(*), count(DISTINCT purchase_id)
  FROM purchase_extra_info WHERE purchase_id IS NOT NULL)
