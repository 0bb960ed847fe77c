SELECT * FROM gmv_purchase_snapshot
