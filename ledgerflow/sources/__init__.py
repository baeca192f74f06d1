"""Readers and writers: Parquet tables, lossless CSV, text reports, catalog tables, optional folders."""
