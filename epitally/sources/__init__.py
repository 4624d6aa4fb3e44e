"""Schemas, readers and writers for source CSVs, Parquet tables, prediction folders and reports."""
