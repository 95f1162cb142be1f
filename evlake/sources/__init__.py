"""Readers of raw export files and writers of Parquet files and catalog tables."""
