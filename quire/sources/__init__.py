"""Readers and writers: Parquet tables, plain-text books, CSV files and broker message streams."""
