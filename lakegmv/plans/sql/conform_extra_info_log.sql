SELECT * FROM purchase_extra_info
