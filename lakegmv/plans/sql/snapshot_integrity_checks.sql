-- One count per rule the history promises.
WITH pairs AS (
  SELECT snapshot_date, purchase_id, count(*) AS copies,
         count(DISTINCT (order_date, release_date, purchase_status, purchase_value, subsidiary, transaction_date)) AS versions
  FROM gmv_purchase_snapshot GROUP BY snapshot_date, purchase_id HAVING count(*) > 1)
SELECT 'rerun_duplicates' AS check_name, (SELECT count(*) FROM pairs) AS offending
UNION ALL SELECT 'rerun_conflicts', (SELECT count(*) FROM pairs WHERE versions > 1)
UNION ALL SELECT 'partition_mismatch', (SELECT count(*) FROM gmv_purchase_snapshot
  WHERE transaction_date IS NULL OR order_date IS NULL OR transaction_date <> order_date)
UNION ALL SELECT 'not_eligible', (SELECT count(*) FROM gmv_purchase_snapshot
  WHERE release_date IS NULL OR purchase_status IS DISTINCT FROM 'APROVADA' OR subsidiary IS NULL)
UNION ALL SELECT 'value_missing', (SELECT count(*) FROM gmv_purchase_snapshot WHERE purchase_value IS NULL)
UNION ALL SELECT 'value_not_rounded', (SELECT count(*) FROM gmv_purchase_snapshot
  WHERE purchase_value <> round(purchase_value::VARCHAR::DECIMAL(38,10), 2)::DOUBLE)
