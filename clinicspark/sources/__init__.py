"""Typed sources and sinks: Parquet tables, snapshots, JSON, JDBC."""
