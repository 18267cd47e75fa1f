"""Readers and writers for Parquet tables, CSV files and XLSX workbooks."""
