-- NULLs in each declared NOT NULL column.
SELECT 'purchase' AS source_table, c.column_name, c.null_rows, t.total_rows
FROM (SELECT count(*) AS total_rows FROM purchase) t,
     (UNPIVOT (SELECT count(*) FILTER (WHERE purchase_id IS NULL) AS purchase_id,
                      count(*) FILTER (WHERE buyer_id IS NULL) AS buyer_id,
                      count(*) FILTER (WHERE prod_item_id IS NULL) AS prod_item_id,
                      count(*) FILTER (WHERE order_date IS NULL) AS order_date,
                      count(*) FILTER (WHERE producer_id IS NULL) AS producer_id,
                      count(*) FILTER (WHERE transaction_datetime IS NULL) AS transaction_datetime,
                      count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date
               FROM purchase) ON COLUMNS(*) INTO NAME column_name VALUE null_rows) c
UNION ALL
SELECT 'product_item', c.column_name, c.null_rows, t.total_rows
FROM (SELECT count(*) AS total_rows FROM product_item) t,
     (UNPIVOT (SELECT count(*) FILTER (WHERE prod_item_id IS NULL) AS prod_item_id,
                      count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                      count(*) FILTER (WHERE item_quantity IS NULL) AS item_quantity,
                      count(*) FILTER (WHERE transaction_datetime IS NULL) AS transaction_datetime,
                      count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date
               FROM product_item) ON COLUMNS(*) INTO NAME column_name VALUE null_rows) c
UNION ALL
SELECT 'purchase_extra_info', c.column_name, c.null_rows, t.total_rows
FROM (SELECT count(*) AS total_rows FROM purchase_extra_info) t,
     (UNPIVOT (SELECT count(*) FILTER (WHERE purchase_id IS NULL) AS purchase_id,
                      count(*) FILTER (WHERE transaction_datetime IS NULL) AS transaction_datetime,
                      count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date
               FROM purchase_extra_info) ON COLUMNS(*) INTO NAME column_name VALUE null_rows) c
UNION ALL
SELECT 'order_transaction_cost_hist', c.column_name, c.null_rows, t.total_rows
FROM (SELECT count(*) AS total_rows FROM order_transaction_cost_hist) t,
     (UNPIVOT (SELECT count(*) FILTER (WHERE purchase_id IS NULL) AS purchase_id,
                      count(*) FILTER (WHERE transaction_datetime IS NULL) AS transaction_datetime,
                      count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date
               FROM order_transaction_cost_hist) ON COLUMNS(*) INTO NAME column_name VALUE null_rows) c
