-- Every distinct stored state, in order.
SELECT DISTINCT * FROM gmv_purchase_snapshot
ORDER BY purchase_id, snapshot_date, order_date NULLS FIRST, release_date NULLS FIRST,
         purchase_status NULLS FIRST, purchase_value NULLS FIRST, subsidiary NULLS FIRST,
         transaction_date NULLS FIRST
