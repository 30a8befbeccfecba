"""Readers and writers for text, count files, CSV and Parquet tables."""
