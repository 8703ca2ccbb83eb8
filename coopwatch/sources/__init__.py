"""Readers and writers: CSV files, Parquet directories, database tables and saved models."""
