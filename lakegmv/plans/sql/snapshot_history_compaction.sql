-- One row per purchase and run date; where reruns differ, the greatest row.
SELECT snapshot_date, purchase_id, order_date, release_date, purchase_status, purchase_value, subsidiary, transaction_date
FROM gmv_purchase_snapshot
QUALIFY row_number() OVER (PARTITION BY snapshot_date, purchase_id
                           ORDER BY order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
                                    purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) = 1
