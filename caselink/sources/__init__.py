"""Readers and writers: Parquet tables, CSV, JSON and workbook rows."""
