"""Readers for Parquet inputs, SQLite snapshots, extracts, the specification and paginated JSON."""
