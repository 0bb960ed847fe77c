-- Events arrived by each weekly run date, per log, and how many of them were rejected.
WITH d AS (
  SELECT unnest(generate_series(DATE '2020-10-04', DATE '2022-09-25', INTERVAL 7 DAY))::DATE AS snapshot_date),
c AS (
  SELECT d.snapshot_date, 'purchase' AS source_table, count(*) AS received,
         count(*) FILTER (WHERE purchase_id IS NULL OR order_date IS NULL OR purchase_status IS NULL) AS rejected
  FROM d JOIN purchase e ON e.transaction_date <= d.snapshot_date GROUP BY d.snapshot_date
  UNION ALL
  SELECT d.snapshot_date, 'product_item', count(*),
         count(*) FILTER (WHERE prod_item_id IS NULL OR purchase_value IS NULL OR purchase_value <= 0)
  FROM d JOIN product_item e ON e.transaction_date <= d.snapshot_date GROUP BY d.snapshot_date
  UNION ALL
  SELECT d.snapshot_date, 'purchase_extra_info', count(*), count(*) FILTER (WHERE purchase_id IS NULL)
  FROM d JOIN purchase_extra_info e ON e.transaction_date <= d.snapshot_date GROUP BY d.snapshot_date)
SELECT snapshot_date, source_table, received, received - rejected AS kept, rejected,
       CASE WHEN received > 0 THEN 100.0 * rejected / received END AS pct_invalid
FROM c
