-- Runs stored twice for a purchase.
SELECT snapshot_date, purchase_id, count(*) AS copies,
       count(DISTINCT (order_date, release_date, purchase_status, purchase_value, subsidiary, transaction_date)) AS versions
FROM gmv_purchase_snapshot
GROUP BY snapshot_date, purchase_id
HAVING count(*) > 1
