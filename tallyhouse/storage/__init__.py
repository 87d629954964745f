"""Storage backends: the Parquet warehouse, a relational database and shared scratch space."""
