"""Readers and writers: Parquet tables, headed CSV lines and published reports."""
