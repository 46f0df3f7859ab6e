"""Readers and writers: Parquet tables, the store, JSON snapshots, exports and databases."""
