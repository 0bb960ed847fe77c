-- Broken declared constraints, one row per check.
WITH pk_p AS (SELECT purchase_id, count(*) AS n FROM purchase WHERE purchase_id IS NOT NULL
              GROUP BY purchase_id HAVING count(*) > 1),
pk_i AS (SELECT prod_item_id, count(*) AS n FROM product_item WHERE prod_item_id IS NOT NULL
         GROUP BY prod_item_id HAVING count(*) > 1),
fk_pi AS (SELECT prod_item_id, count(*) AS n FROM purchase WHERE prod_item_id IS NOT NULL
          AND prod_item_id NOT IN (SELECT prod_item_id FROM product_item WHERE prod_item_id IS NOT NULL)
          GROUP BY prod_item_id),
fk_x AS (SELECT purchase_id, count(*) AS n FROM purchase_extra_info WHERE purchase_id IS NOT NULL
         AND purchase_id NOT IN (SELECT purchase_id FROM purchase WHERE purchase_id IS NOT NULL)
         GROUP BY purchase_id),
fk_c AS (SELECT purchase_id, count(*) AS n FROM order_transaction_cost_hist WHERE purchase_id IS NOT NULL
         AND purchase_id NOT IN (SELECT purchase_id FROM purchase WHERE purchase_id IS NOT NULL)
         GROUP BY purchase_id)
SELECT 'pk_purchase' AS check_name, (SELECT count(*) FROM pk_p) AS offending_keys,
       (SELECT coalesce(sum(n), 0) FROM pk_p)::BIGINT AS offending_rows
UNION ALL SELECT 'pk_product_item', (SELECT count(*) FROM pk_i), (SELECT coalesce(sum(n), 0) FROM pk_i)::BIGINT
UNION ALL SELECT 'fk_purchase_product_item', (SELECT count(*) FROM fk_pi), (SELECT coalesce(sum(n), 0) FROM fk_pi)::BIGINT
UNION ALL SELECT 'fk_extra_info_purchase', (SELECT count(*) FROM fk_x), (SELECT coalesce(sum(n), 0) FROM fk_x)::BIGINT
UNION ALL SELECT 'fk_cost_purchase', (SELECT count(*) FROM fk_c), (SELECT coalesce(sum(n), 0) FROM fk_c)::BIGINT
UNION ALL SELECT 'not_null_purchase',
  (SELECT (count(*) FILTER (WHERE purchase_id IS NULL) > 0)::INT + (count(*) FILTER (WHERE buyer_id IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE prod_item_id IS NULL) > 0)::INT + (count(*) FILTER (WHERE order_date IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE producer_id IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_datetime IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_date IS NULL) > 0)::INT FROM purchase),
  (SELECT count(*) FROM purchase WHERE purchase_id IS NULL OR buyer_id IS NULL OR prod_item_id IS NULL
     OR order_date IS NULL OR producer_id IS NULL OR transaction_datetime IS NULL OR transaction_date IS NULL)
UNION ALL SELECT 'not_null_product_item',
  (SELECT (count(*) FILTER (WHERE prod_item_id IS NULL) > 0)::INT + (count(*) FILTER (WHERE product_id IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE item_quantity IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_datetime IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_date IS NULL) > 0)::INT FROM product_item),
  (SELECT count(*) FROM product_item WHERE prod_item_id IS NULL OR product_id IS NULL OR item_quantity IS NULL
     OR transaction_datetime IS NULL OR transaction_date IS NULL)
UNION ALL SELECT 'not_null_purchase_extra_info',
  (SELECT (count(*) FILTER (WHERE purchase_id IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_datetime IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_date IS NULL) > 0)::INT FROM purchase_extra_info),
  (SELECT count(*) FROM purchase_extra_info WHERE purchase_id IS NULL OR transaction_datetime IS NULL
     OR transaction_date IS NULL)
UNION ALL SELECT 'not_null_order_transaction_cost_hist',
  (SELECT (count(*) FILTER (WHERE purchase_id IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_datetime IS NULL) > 0)::INT
        + (count(*) FILTER (WHERE transaction_date IS NULL) > 0)::INT FROM order_transaction_cost_hist),
  (SELECT count(*) FROM order_transaction_cost_hist WHERE purchase_id IS NULL OR transaction_datetime IS NULL
     OR transaction_date IS NULL)
