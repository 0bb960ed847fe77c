SELECT * FROM purchase
