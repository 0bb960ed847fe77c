-- What each weekly run saw of each log: events received, kept, rejected and superseded.
WITH runs AS (
  SELECT unnest(generate_series(DATE '2020-10-04', DATE '2022-09-25', INTERVAL 7 DAY))::DATE AS snapshot_date),
logs AS (SELECT unnest(['purchase', 'product_item', 'purchase_extra_info']) AS source_table),
events AS (
  SELECT 'purchase' AS source_table, transaction_date, purchase_id AS event_key,
         purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL AS is_valid
  FROM purchase
  UNION ALL
  SELECT 'product_item' AS source_table, transaction_date, prod_item_id AS event_key,
         prod_item_id IS NOT NULL AND coalesce(purchase_value > 0, false) AS is_valid
  FROM product_item
  UNION ALL
  SELECT 'purchase_extra_info' AS source_table, transaction_date, purchase_id AS event_key,
         purchase_id IS NOT NULL AS is_valid
  FROM purchase_extra_info),
counts AS (
  SELECT r.snapshot_date, l.source_table, count(e.source_table) AS received,
         count(*) FILTER (e.is_valid) AS kept, count(DISTINCT e.event_key) FILTER (e.is_valid) AS current_keys
  FROM runs r CROSS JOIN logs l
       LEFT JOIN events e ON e.source_table = l.source_table AND e.transaction_date <= r.snapshot_date
  GROUP BY r.snapshot_date, l.source_table)
SELECT snapshot_date, source_table, received, kept, received - kept AS rejected, kept - current_keys AS superseded,
       CASE WHEN received > 0 THEN (received - kept) * 100.0 / received END AS pct_invalid
FROM counts
