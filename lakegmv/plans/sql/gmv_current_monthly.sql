-- Current GMV per order month and subsidiary from each purchase's newest stored row.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
               purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot)
  WHERE rn = 1)
SELECT date_trunc('month', order_date)::DATE AS order_month, subsidiary,
       round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
       count(purchase_id) AS purchase_count
FROM newest GROUP BY 1, 2
ORDER BY order_month, subsidiary NULLS FIRST
