-- Rows, purchases and GMV per stored run.
WITH runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id, snapshot_date
      ORDER BY order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot)
  WHERE rn = 1),
counts AS (
  SELECT snapshot_date, count(*) AS row_count, count(DISTINCT purchase_id) AS purchases
  FROM gmv_purchase_snapshot GROUP BY snapshot_date)
SELECT c.snapshot_date, c.row_count, c.purchases,
       round(sum(r.purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv
FROM counts c JOIN runs r USING (snapshot_date)
GROUP BY c.snapshot_date, c.row_count, c.purchases
ORDER BY c.snapshot_date
