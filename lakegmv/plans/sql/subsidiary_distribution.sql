-- Purchases and share per subsidiary in the latest run.
WITH runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id, snapshot_date
      ORDER BY order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot)
  WHERE rn = 1),
latest AS (SELECT * FROM runs WHERE snapshot_date = (SELECT max(snapshot_date) FROM gmv_purchase_snapshot))
SELECT subsidiary, count(*) AS purchases, count(*) / sum(count(*)) OVER () AS share
FROM latest GROUP BY subsidiary
