-- Stored rows against those that the runs of the stored dates give from the logs.
WITH d AS (SELECT DISTINCT snapshot_date FROM gmv_purchase_snapshot),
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
rebuilt AS (
  SELECT snapshot_date, purchase_id, order_date, release_date, purchase_status,
         round(purchase_value::VARCHAR::DECIMAL(38,10), 2)::DOUBLE AS purchase_value, subsidiary,
         order_date AS transaction_date
  FROM state
  WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, purchase_id
      ORDER BY order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot)
  WHERE rn = 1),
both_sides AS (
  SELECT coalesce(s.snapshot_date, r.snapshot_date) AS snapshot_date, coalesce(s.purchase_id, r.purchase_id) AS purchase_id,
         CASE WHEN s.purchase_id IS NULL THEN 'missing' WHEN r.purchase_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
         concat_ws(',', CASE WHEN s.order_date IS DISTINCT FROM r.order_date THEN 'order_date' END,
                   CASE WHEN s.release_date IS DISTINCT FROM r.release_date THEN 'release_date' END,
                   CASE WHEN s.purchase_status IS DISTINCT FROM r.purchase_status THEN 'purchase_status' END,
                   CASE WHEN s.purchase_value IS DISTINCT FROM r.purchase_value THEN 'purchase_value' END,
                   CASE WHEN s.subsidiary IS DISTINCT FROM r.subsidiary THEN 'subsidiary' END,
                   CASE WHEN s.transaction_date IS DISTINCT FROM r.transaction_date THEN 'transaction_date' END) AS names,
         s.purchase_value AS stored_value, r.purchase_value AS rebuilt_value
  FROM stored s FULL JOIN rebuilt r ON s.snapshot_date = r.snapshot_date AND s.purchase_id = r.purchase_id)
SELECT snapshot_date, purchase_id, difference, CASE WHEN difference = 'changed' THEN names END AS changed_columns, stored_value,
       rebuilt_value
FROM both_sides WHERE difference <> 'changed' OR names <> ''
