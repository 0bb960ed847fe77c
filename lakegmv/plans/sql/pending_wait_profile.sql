-- Waits for the item and the subsidiary, with a product-limit estimate of the share that waits longer.
WITH today AS (
  SELECT max(d) AS as_of FROM (
    SELECT max(transaction_date) AS d FROM purchase UNION ALL SELECT max(transaction_date) FROM product_item
    UNION ALL SELECT max(transaction_date) FROM purchase_extra_info)),
p AS (
  SELECT purchase_id, prod_item_id, min(transaction_date) OVER (PARTITION BY purchase_id) AS began, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY transaction_datetime DESC, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST,
             order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST,
             purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
             purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
  FROM purchase WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL),
waits AS (
  SELECT 'product_item' AS source_table, began,
         (SELECT min(transaction_date) FROM product_item i WHERE i.prod_item_id = p.prod_item_id AND i.purchase_value > 0) AS ended
  FROM p WHERE rn = 1
  UNION ALL
  SELECT 'purchase_extra_info', began,
         (SELECT min(transaction_date) FROM purchase_extra_info x WHERE x.purchase_id = p.purchase_id AND x.subsidiary IS NOT NULL)
  FROM p WHERE rn = 1),
days AS (
  SELECT source_table, greatest(coalesce(ended, as_of) - began, 0)::INT AS wait_days, count(ended) AS arrived,
         count(*) - count(ended) AS still_waiting
  FROM waits CROSS JOIN today GROUP BY ALL),
at_risk AS (
  SELECT *, sum(arrived + still_waiting) OVER (PARTITION BY source_table ORDER BY wait_days DESC)::BIGINT AS at_risk FROM days)
SELECT source_table, wait_days, at_risk, arrived, still_waiting,
       product(1 - arrived / at_risk) OVER (PARTITION BY source_table ORDER BY wait_days) AS share_waiting
FROM at_risk
