"""Storage adapters: folders, Parquet tables, topics and relational databases."""
