WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY transaction_datetime DESC, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST,
               order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST,
               purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
               purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM purchase
    WHERE transaction_date <= DATE '2022-10-05' AND purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL)
  WHERE rn = 1),
i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY prod_item_id
      ORDER BY transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
               item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM product_item
    WHERE transaction_date <= DATE '2022-10-05' AND prod_item_id IS NOT NULL AND purchase_value > 0)
  WHERE rn = 1),
x AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY transaction_datetime DESC, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM purchase_extra_info
    WHERE transaction_date <= DATE '2022-10-05' AND purchase_id IS NOT NULL)
  WHERE rn = 1),
state AS (
  SELECT p.purchase_id, p.buyer_id, p.prod_item_id, p.producer_id, p.order_date, p.release_date,
         p.purchase_status, i.product_id, i.item_quantity, i.purchase_value, x.subsidiary
  FROM p LEFT JOIN i ON p.prod_item_id = i.prod_item_id LEFT JOIN x ON p.purchase_id = x.purchase_id),
-- Purchases stored before the run whose newest stored row differs from their state on the day of the run.
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot WHERE snapshot_date < DATE '2022-10-05')
  WHERE rn = 1),
now AS (
  SELECT purchase_id, order_date, release_date, purchase_status,
         round(purchase_value::VARCHAR::DECIMAL(38,10), 2)::DOUBLE AS purchase_value, subsidiary
  FROM state)
SELECT DATE '2022-10-05' AS snapshot_date, n.*, n.order_date AS transaction_date
FROM now n JOIN stored s USING (purchase_id)
WHERE (n.order_date, n.release_date, n.purchase_status, n.purchase_value, n.subsidiary)
      IS DISTINCT FROM (s.order_date, s.release_date, s.purchase_status, s.purchase_value, s.subsidiary)
