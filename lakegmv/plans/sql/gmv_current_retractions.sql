-- Current daily GMV; a purchase whose newest stored state is not eligible leaves GMV.
WITH newest AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
             purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
  FROM gmv_purchase_snapshot)
WHERE rn = 1)
SELECT order_date AS transaction_date, subsidiary,
       round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
       count(purchase_id) AS purchase_count, max(snapshot_date) AS last_processed_at
FROM newest
WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL
GROUP BY order_date, subsidiary
ORDER BY transaction_date, subsidiary NULLS FIRST
