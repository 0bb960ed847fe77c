-- Each run against the previous one, threshold 0.3.
WITH runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id, snapshot_date
      ORDER BY order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot)
  WHERE rn = 1),
summary AS (
  SELECT snapshot_date, count(*) AS purchases,
         round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv
  FROM runs GROUP BY snapshot_date),
paired AS (
  SELECT snapshot_date, purchases, gmv,
         lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot_date,
         lag(purchases) OVER (ORDER BY snapshot_date) AS prev_purchases,
         lag(gmv) OVER (ORDER BY snapshot_date) AS prev_gmv
  FROM summary)
SELECT snapshot_date, previous_snapshot_date,
       purchases::DOUBLE / prev_purchases AS purchases_ratio,
       CASE WHEN prev_gmv <> 0 THEN gmv / prev_gmv END AS gmv_ratio,
       purchases::DOUBLE / prev_purchases < 0.7 AS volume_drop,
       coalesce(abs(CASE WHEN prev_gmv <> 0 THEN gmv / prev_gmv END - 1) > 0.3, false) AS gmv_shift
FROM paired WHERE previous_snapshot_date IS NOT NULL
ORDER BY snapshot_date
