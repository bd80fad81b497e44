"""Readers and writers: Parquet tables, raw CSV lines, CSV folders."""
