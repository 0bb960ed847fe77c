-- January 2021 as known on 2021-01-31: period filter first, then newest per purchase.
WITH newest AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
             purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
  FROM gmv_purchase_snapshot
  WHERE snapshot_date <= DATE '2021-01-31'
    AND transaction_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31')
WHERE rn = 1)
SELECT order_date AS transaction_date, subsidiary,
       round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
       count(purchase_id) AS purchase_count
FROM newest GROUP BY order_date, subsidiary
ORDER BY transaction_date, subsidiary NULLS FIRST
