"""Readers for Parquet tables, delivery folders and the workbooks they contain."""
