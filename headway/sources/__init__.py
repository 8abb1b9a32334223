"""Readers and writers: parquet feed tables, CSV/ZIP feeds, register workbooks, CSV reports."""
