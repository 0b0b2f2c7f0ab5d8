"""Readers and writers for Parquet tables, incrementally loaded batch tables and XLSX workbooks."""
