"""Readers and writers for CSV source files, Parquet tables and relational databases."""
