"""Readers for the raw downloads, whether they landed as Parquet tables or as individual files."""
