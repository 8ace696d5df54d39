"""Readers and writers: Parquet tables, whole files, index text, models."""
