"""Sinks with atomic writes: Parquet tables, the warehouse and relational databases."""
