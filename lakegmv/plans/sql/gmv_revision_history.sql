-- GMV known after each stored run, with equal figures of neighbouring runs merged into one span.
WITH d AS (SELECT DISTINCT snapshot_date AS day FROM gmv_purchase_snapshot),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.day, h.*, row_number() OVER (
      PARTITION BY d.day, h.purchase_id
      ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM d JOIN gmv_purchase_snapshot h ON h.snapshot_date <= d.day)
  WHERE rn = 1),
figures AS (
  SELECT order_date, subsidiary, day, round(sum(purchase_value::VARCHAR::DECIMAL(38,10)), 2)::DOUBLE AS gmv,
         count(purchase_id) AS purchase_count
  FROM newest GROUP BY order_date, subsidiary, day),
groups AS (SELECT DISTINCT order_date, subsidiary FROM figures),
every_day AS (
  SELECT g.order_date, g.subsidiary, d.day, f.gmv, f.purchase_count,
         row(f.gmv, f.purchase_count) AS now,
         lag(row(f.gmv, f.purchase_count)) OVER (PARTITION BY g.order_date, g.subsidiary ORDER BY d.day) AS before
  FROM groups g CROSS JOIN d
  LEFT JOIN figures f ON f.day = d.day AND f.order_date = g.order_date AND f.subsidiary IS NOT DISTINCT FROM g.subsidiary),
revised AS (
  SELECT *, lead(day) OVER (PARTITION BY order_date, subsidiary ORDER BY day) AS following
  FROM every_day WHERE before IS NULL OR now IS DISTINCT FROM before)
SELECT order_date AS transaction_date, subsidiary, day AS known_from, following - 1 AS known_until, gmv, purchase_count
FROM revised WHERE purchase_count IS NOT NULL
