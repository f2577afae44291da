"""Readers for Parquet tables, directories of CSV files and workbooks, and mapping files."""
