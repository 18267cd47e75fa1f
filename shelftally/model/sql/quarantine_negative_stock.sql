SELECT * EXCLUDE (loaded_at) FROM stock_history WHERE stock_qty < 0
