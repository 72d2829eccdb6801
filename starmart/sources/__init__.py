"""Data sources and sinks: CSV sheets, Parquet directories and the warehouse."""
