-- Exact resends per source table.
SELECT source_table, row_count, distinct_rows, row_count - distinct_rows AS repeated_copies FROM (
  SELECT 'purchase' AS source_table, (SELECT count(*) FROM purchase) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase)) AS distinct_rows
  UNION ALL
  SELECT 'product_item', (SELECT count(*) FROM product_item), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_item))
  UNION ALL
  SELECT 'purchase_extra_info', (SELECT count(*) FROM purchase_extra_info),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_extra_info))
  UNION ALL
  SELECT 'order_transaction_cost_hist', (SELECT count(*) FROM order_transaction_cost_hist),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_transaction_cost_hist)))
