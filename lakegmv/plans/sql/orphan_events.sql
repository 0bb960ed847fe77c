-- Foreign-key values with no parent row.
SELECT 'purchase' AS source_table, prod_item_id AS event_key, count(*) AS row_count
FROM purchase
WHERE prod_item_id IS NOT NULL
  AND prod_item_id NOT IN (SELECT prod_item_id FROM product_item WHERE prod_item_id IS NOT NULL)
GROUP BY prod_item_id
UNION ALL
SELECT 'purchase_extra_info', purchase_id, count(*)
FROM purchase_extra_info
WHERE purchase_id IS NOT NULL
  AND purchase_id NOT IN (SELECT purchase_id FROM purchase WHERE purchase_id IS NOT NULL)
GROUP BY purchase_id
UNION ALL
SELECT 'order_transaction_cost_hist', purchase_id, count(*)
FROM order_transaction_cost_hist
WHERE purchase_id IS NOT NULL
  AND purchase_id NOT IN (SELECT purchase_id FROM purchase WHERE purchase_id IS NOT NULL)
GROUP BY purchase_id
