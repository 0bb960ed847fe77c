-- Rows received, kept and rejected per log.
WITH c AS (
  SELECT 'purchase' AS source_table, count(*) AS received,
         count(*) FILTER (WHERE purchase_id IS NULL OR order_date IS NULL OR purchase_status IS NULL) AS rejected
  FROM purchase
  UNION ALL
  SELECT 'product_item', count(*),
         count(*) FILTER (WHERE prod_item_id IS NULL OR purchase_value IS NULL OR purchase_value <= 0)
  FROM product_item
  UNION ALL
  SELECT 'purchase_extra_info', count(*), count(*) FILTER (WHERE purchase_id IS NULL)
  FROM purchase_extra_info)
SELECT source_table, received, received - rejected AS kept, rejected,
       CASE WHEN received > 0 THEN 100.0 * rejected / received END AS pct_invalid
FROM c
