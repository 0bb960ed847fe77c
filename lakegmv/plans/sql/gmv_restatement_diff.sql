-- January 2021 as known at close (2021-01-31) against what is known on 2022-09-25.
WITH a AS (
  SELECT order_date AS transaction_date, subsidiary,
         round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
         count(purchase_id) AS cnt
  FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
             purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot
    WHERE snapshot_date <= DATE '2021-01-31'
      AND transaction_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31')
  WHERE rn = 1)
  GROUP BY order_date, subsidiary),
b AS (
  SELECT order_date AS transaction_date, subsidiary,
         round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
         count(purchase_id) AS cnt
  FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
             purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot
    WHERE snapshot_date <= DATE '2022-09-25'
      AND transaction_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31')
  WHERE rn = 1)
  GROUP BY order_date, subsidiary)
SELECT coalesce(a.transaction_date, b.transaction_date) AS transaction_date,
       coalesce(a.subsidiary, b.subsidiary) AS subsidiary,
       a.gmv AS gmv_a, b.gmv AS gmv_b, a.cnt AS count_a, b.cnt AS count_b,
       round(coalesce(b.gmv, 0)::DECIMAL(38,10) - coalesce(a.gmv, 0)::DECIMAL(38,10), 2)::DOUBLE AS gmv_change
FROM a FULL OUTER JOIN b
  ON a.transaction_date = b.transaction_date AND a.subsidiary IS NOT DISTINCT FROM b.subsidiary
ORDER BY transaction_date, subsidiary NULLS FIRST
