-- Newest valid item event per prod_item_id, whole row.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY prod_item_id
    ORDER BY transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
             item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
  FROM product_item
  WHERE prod_item_id IS NOT NULL AND purchase_value > 0)
WHERE rn = 1
