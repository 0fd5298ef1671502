"""Input readers and result storage: Parquet tables, CSV deliveries, versioned stores and scratch tables."""
