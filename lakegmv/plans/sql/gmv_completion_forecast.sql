-- GMV of each order month at the end of each month, grown by the factors that were known by then.
WITH m AS (
  SELECT i, (DATE '2020-10-01' + to_months(i))::DATE AS first_day, last_day(DATE '2020-10-01' + to_months(i)) AS close
  FROM generate_series(0, 17) AS t(i)),
d AS (SELECT i, close AS snapshot_date FROM m UNION ALL SELECT 99, DATE '9999-12-31'),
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
known AS (
  SELECT snapshot_date, date_trunc('month', order_date)::DATE AS first_day,
         sum(round(purchase_value::VARCHAR::DECIMAL(38,10), 2)) AS gmv
  FROM state
  WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL
  GROUP BY ALL),
gmv AS (
  SELECT m.i AS month, d.i AS close, d.snapshot_date, m.first_day, coalesce(k.gmv, 0)::DOUBLE AS gmv
  FROM m JOIN d ON d.i >= m.i LEFT JOIN known k ON k.snapshot_date = d.snapshot_date AND k.first_day = m.first_day),
factors AS (
  SELECT x.i AS close, b.close - b.month AS age, CASE WHEN sum(b.gmv) = 0 THEN 1 ELSE sum(a.gmv) / sum(b.gmv) END AS factor
  FROM m x JOIN gmv a ON a.close <= x.i JOIN gmv b ON b.month = a.month AND b.close = a.close - 1
  GROUP BY ALL),
forecast AS (
  SELECT g.snapshot_date, g.first_day, g.gmv, n.gmv AS now,
         g.gmv * coalesce((SELECT product(f.factor) FROM factors f WHERE f.close = g.close AND f.age >= g.close - g.month), 1) AS forecast
  FROM gmv g JOIN gmv n ON n.month = g.month AND n.close = 99
  WHERE g.close < 99)
SELECT snapshot_date AS forecast_on, first_day AS order_month, round(gmv, 2) AS known_gmv, round(forecast, 2) AS forecast_gmv,
       round(now, 2) AS gmv_now, CASE WHEN now <> 0 THEN round(100 * (forecast - now) / now, 2) END AS error_pct
FROM forecast
