"""Storage layer: table layouts, the Parquet warehouse, payload files and databases."""
