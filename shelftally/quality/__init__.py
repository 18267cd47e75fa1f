"""Data quality checks for dropped or duplicated stock, and exception reports for manual review."""
