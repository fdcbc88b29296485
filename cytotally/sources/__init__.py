"""Readers and writers for Parquet tables, CSV exports, the store and report files."""
