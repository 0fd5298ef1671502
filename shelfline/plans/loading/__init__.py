"""Ingest delivered CSV files into the raw table and run a full refresh from them."""
