"""Star schema: a monthly stock fact table with date, store and product dimensions."""
