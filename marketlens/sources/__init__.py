"""Data sources and sinks: the market feed, landing zones and Parquet tables."""
