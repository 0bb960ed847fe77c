-- Newest stored row per purchase.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
             purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
  FROM gmv_purchase_snapshot)
WHERE rn = 1
