-- The state at the end of every order month, and now (a close in the year 9999).
WITH closes AS (
  SELECT DISTINCT last_day(order_date) AS close FROM purchase WHERE order_date IS NOT NULL
  UNION ALL SELECT DATE '9999-12-31'),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.close, t.*, row_number() OVER (
      PARTITION BY c.close, purchase_id
      ORDER BY transaction_datetime DESC, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST,
               order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST,
               purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
               purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM closes c JOIN purchase t ON t.transaction_date <= c.close
    WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL)
  WHERE rn = 1),
i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.close, t.*, row_number() OVER (
      PARTITION BY c.close, prod_item_id
      ORDER BY transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
               item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM closes c JOIN product_item t ON t.transaction_date <= c.close
    WHERE prod_item_id IS NOT NULL AND purchase_value > 0)
  WHERE rn = 1),
x AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.close, t.*, row_number() OVER (
      PARTITION BY c.close, purchase_id
      ORDER BY transaction_datetime DESC, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST,
               transaction_date DESC NULLS LAST) AS rn
    FROM closes c JOIN purchase_extra_info t ON t.transaction_date <= c.close
    WHERE purchase_id IS NOT NULL)
  WHERE rn = 1),
state AS (
  SELECT p.close, p.purchase_id, last_day(p.order_date) AS month_end,
         round(i.purchase_value::VARCHAR::DECIMAL(38,10), 2) AS value,
         CASE WHEN release_date IS NULL THEN 'not_released' WHEN purchase_status <> 'APROVADA' THEN 'status_not_approved'
              WHEN subsidiary IS NULL THEN 'subsidiary_missing' END AS reason
  FROM p LEFT JOIN i ON p.prod_item_id = i.prod_item_id AND p.close = i.close
         LEFT JOIN x ON p.purchase_id = x.purchase_id AND p.close = x.close),
now AS (SELECT * FROM state WHERE close = DATE '9999-12-31'),
counted AS (
  SELECT purchase_id, month_end FROM now WHERE reason IS NULL
  UNION SELECT purchase_id, month_end FROM state WHERE reason IS NULL AND close = month_end),
reasons AS (
  SELECT c.month_end, a.value AS value_then, b.value AS value_now,
         CASE WHEN a.purchase_id IS NULL THEN 'not_arrived' WHEN a.reason IS NOT NULL THEN a.reason
              WHEN a.month_end <> c.month_end THEN 'other_month' END AS reason_then,
         CASE WHEN b.purchase_id IS NULL THEN 'not_arrived' WHEN b.reason IS NOT NULL THEN b.reason
              WHEN b.month_end <> c.month_end THEN 'other_month' END AS reason_now
  FROM counted c LEFT JOIN state a ON a.purchase_id = c.purchase_id AND a.close = c.month_end
                 LEFT JOIN now b ON b.purchase_id = c.purchase_id)
SELECT date_trunc('month', month_end)::DATE AS order_month,
       CASE WHEN reason_then IS NOT NULL THEN 'entered' WHEN reason_now IS NOT NULL THEN 'left' ELSE 'stayed' END AS movement,
       coalesce(reason_then, reason_now,
                CASE WHEN value_then IS DISTINCT FROM value_now THEN 'value_changed' ELSE 'unchanged' END) AS reason,
       count(*) AS purchases,
       round(sum(CASE WHEN reason_now IS NULL THEN coalesce(value_now, 0) ELSE 0 END
                 - CASE WHEN reason_then IS NULL THEN coalesce(value_then, 0) ELSE 0 END), 2)::DOUBLE AS gmv_change
FROM reasons
GROUP BY ALL
