SELECT * FROM order_transaction_cost_hist
