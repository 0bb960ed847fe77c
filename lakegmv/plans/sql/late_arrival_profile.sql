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
  WHERE rn = 1)
SELECT 'product_item' AS source_table, (f.first_day - p.order_date)::INTEGER AS lag_days, count(*) AS purchases
FROM p JOIN (SELECT prod_item_id, min(transaction_date) AS first_day FROM product_item
             WHERE prod_item_id IS NOT NULL AND purchase_value > 0 GROUP BY prod_item_id) f
  ON p.prod_item_id = f.prod_item_id
GROUP BY 1, 2
UNION ALL
SELECT 'purchase_extra_info', (f.first_day - p.order_date)::INTEGER, count(*)
FROM p JOIN (SELECT purchase_id, min(transaction_date) AS first_day FROM purchase_extra_info
             WHERE purchase_id IS NOT NULL GROUP BY purchase_id) f
  ON p.purchase_id = f.purchase_id
GROUP BY 1, 2
