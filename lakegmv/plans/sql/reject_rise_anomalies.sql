-- Reject share and volume against the previous arrival day, threshold 0.3.
WITH daily AS (
  SELECT 'purchase' AS source_table, transaction_date, count(*) AS received,
         count(*) FILTER (WHERE purchase_id IS NULL OR order_date IS NULL OR purchase_status IS NULL) AS rejected
  FROM purchase GROUP BY transaction_date
  UNION ALL
  SELECT 'product_item', transaction_date, count(*),
         count(*) FILTER (WHERE prod_item_id IS NULL OR purchase_value IS NULL OR purchase_value <= 0)
  FROM product_item GROUP BY transaction_date
  UNION ALL
  SELECT 'purchase_extra_info', transaction_date, count(*), count(*) FILTER (WHERE purchase_id IS NULL)
  FROM purchase_extra_info GROUP BY transaction_date
),
paired AS (
  SELECT source_table, transaction_date, received, rejected::DOUBLE / received AS reject_share,
         lag(transaction_date) OVER w AS previous_date,
         lag(rejected::DOUBLE / received) OVER w AS previous_share,
         lag(received) OVER w AS prev_received
  FROM daily WINDOW w AS (PARTITION BY source_table ORDER BY transaction_date))
SELECT source_table, transaction_date, previous_date, reject_share, previous_share,
       received::DOUBLE / prev_received AS volume_ratio,
       reject_share > previous_share * 1.3 AND reject_share > 0 AS reject_rise,
       received::DOUBLE / prev_received < 0.7 AS volume_drop
FROM paired WHERE previous_date IS NOT NULL
