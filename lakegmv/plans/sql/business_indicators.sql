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
    WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL)
  WHERE rn = 1),
i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY prod_item_id
      ORDER BY transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
               item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM product_item
    WHERE prod_item_id IS NOT NULL AND purchase_value > 0)
  WHERE rn = 1),
x AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY transaction_datetime DESC, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM purchase_extra_info
    WHERE purchase_id IS NOT NULL)
  WHERE rn = 1),
state AS (
  SELECT p.purchase_id, p.buyer_id, p.prod_item_id, p.producer_id, p.order_date, p.release_date,
         p.purchase_status, i.product_id, i.item_quantity, i.purchase_value, x.subsidiary
  FROM p LEFT JOIN i ON p.prod_item_id = i.prod_item_id LEFT JOIN x ON p.purchase_id = x.purchase_id)
SELECT count(*) AS purchases,
       count(*) FILTER (WHERE purchase_status = 'APROVADA') AS approved,
       count(*) FILTER (WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL) AS eligible,
       count(*) - count(*) FILTER (WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL) AS excluded,
       round(sum(round(purchase_value::VARCHAR::DECIMAL(38,10), 2)) FILTER (
         WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND subsidiary IS NOT NULL), 2)::DOUBLE AS gmv
FROM state
