SELECT * FROM purchase_extra_info WHERE purchase_id IS NOT NULL
