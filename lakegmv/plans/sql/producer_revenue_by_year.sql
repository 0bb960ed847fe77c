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
lines AS (
  SELECT p.purchase_id, p.producer_id, i.product_id, p.release_date, p.purchase_status, i.purchase_value
  FROM p JOIN i ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
  WHERE p.release_date IS NOT NULL)
SELECT producer_id, year(release_date)::INTEGER AS release_year,
       sum(purchase_value::VARCHAR::DECIMAL(38,10))::DOUBLE AS total_revenue,
       row_number() OVER (PARTITION BY year(release_date)
                          ORDER BY sum(purchase_value::VARCHAR::DECIMAL(38,10)) DESC, producer_id)::INTEGER AS rank_in_year
FROM lines GROUP BY producer_id, year(release_date)
