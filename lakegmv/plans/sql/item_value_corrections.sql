-- Item values that changed from one day to the next after the purchase was first stored.
WITH events AS (
  SELECT * FROM product_item WHERE prod_item_id IS NOT NULL AND purchase_value > 0),
days AS (SELECT DISTINCT prod_item_id, transaction_date AS day FROM events WHERE transaction_date IS NOT NULL),
by_day AS (
  SELECT d.prod_item_id, d.day, round(e.purchase_value::VARCHAR::DECIMAL(38,10), 2)::DOUBLE AS new_value
  FROM days d JOIN events e ON e.prod_item_id = d.prod_item_id AND e.transaction_date <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.prod_item_id, d.day
                             ORDER BY transaction_datetime DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
                                      product_id DESC NULLS LAST, item_quantity DESC NULLS LAST,
                                      purchase_value DESC NULLS LAST) = 1),
changes AS (SELECT *, lag(new_value) OVER (PARTITION BY prod_item_id ORDER BY day) AS old_value FROM by_day),
stored AS (SELECT purchase_id, min(snapshot_date) AS first_stored FROM gmv_purchase_snapshot GROUP BY purchase_id),
bought AS (
  SELECT purchase_id, prod_item_id FROM purchase
  WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY purchase_id
                             ORDER BY transaction_datetime DESC NULLS LAST, buyer_id DESC NULLS LAST,
                                      prod_item_id DESC NULLS LAST) = 1)
SELECT purchase_id, prod_item_id, first_stored, day AS corrected_on, old_value, new_value
FROM stored JOIN bought USING (purchase_id) JOIN changes USING (prod_item_id)
WHERE day > first_stored AND old_value <> new_value
