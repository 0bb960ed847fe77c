-- January 2021 as the report showed on 2021-01-31, rebuilt from the logs and the weekly runs.
WITH d AS (
  SELECT unnest(generate_series(DATE '2020-10-04', DATE '2022-09-25', INTERVAL 7 DAY))::DATE AS snapshot_date),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.snapshot_date, e.*, row_number() OVER (
      PARTITION BY d.snapshot_date, e.purchase_id
      ORDER BY transaction_datetime DESC, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST,
               order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST,
               purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
               purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM d JOIN purchase e ON e.transaction_date <= d.snapshot_date
    WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL)
  WHERE rn = 1),
i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.snapshot_date, e.*, row_number() OVER (
      PARTITION BY d.snapshot_date, e.prod_item_id
      ORDER BY transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
               item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM d JOIN product_item e ON e.transaction_date <= d.snapshot_date
    WHERE prod_item_id IS NOT NULL AND purchase_value > 0)
  WHERE rn = 1),
x AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.snapshot_date, e.*, row_number() OVER (
      PARTITION BY d.snapshot_date, e.purchase_id
      ORDER BY transaction_datetime DESC, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM d JOIN purchase_extra_info e ON e.transaction_date <= d.snapshot_date
    WHERE purchase_id IS NOT NULL)
  WHERE rn = 1),
state AS (
  SELECT p.snapshot_date, p.purchase_id, p.buyer_id, p.prod_item_id, p.producer_id, p.order_date, p.release_date,
         p.purchase_status, i.product_id, i.item_quantity, i.purchase_value, x.subsidiary
  FROM p LEFT JOIN i ON p.snapshot_date = i.snapshot_date AND p.prod_item_id = i.prod_item_id
       LEFT JOIN x ON p.snapshot_date = x.snapshot_date AND p.purchase_id = x.purchase_id),
history AS (
  SELECT snapshot_date, purchase_id, order_date, release_date, purchase_status,
         round(purchase_value::VARCHAR::DECIMAL(38,10), 2)::DOUBLE AS purchase_value, subsidiary,
         order_date AS transaction_date
  FROM state
  WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL)
,
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST,
               purchase_status DESC NULLS LAST, purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM history
    WHERE snapshot_date <= DATE '2021-01-31'
      AND transaction_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31')
  WHERE rn = 1)
SELECT order_date AS transaction_date, subsidiary,
       round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
       count(purchase_id) AS purchase_count
FROM newest GROUP BY order_date, subsidiary
ORDER BY transaction_date, subsidiary NULLS FIRST
