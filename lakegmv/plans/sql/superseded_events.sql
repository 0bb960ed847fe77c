-- Valid events other than one copy of each key's newest event.
SELECT source_table, event_key, transaction_datetime FROM (
  SELECT 'purchase' AS source_table, purchase_id AS event_key, transaction_datetime, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY transaction_datetime DESC, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST,
             order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST,
             purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
             purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
  FROM purchase WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
  UNION ALL
  SELECT 'product_item', prod_item_id, transaction_datetime, row_number() OVER (
    PARTITION BY prod_item_id
    ORDER BY transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
             item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST, transaction_date DESC NULLS LAST)
  FROM product_item WHERE prod_item_id IS NOT NULL AND purchase_value > 0
  UNION ALL
  SELECT 'purchase_extra_info', purchase_id, transaction_datetime, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY transaction_datetime DESC, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST)
  FROM purchase_extra_info WHERE purchase_id IS NOT NULL)
WHERE rn > 1
