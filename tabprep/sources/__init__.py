"""Readers and writers: Parquet tables by name, CSV text parsed with Spark
expressions, the delivery ingest store, and a table writer for Parquet or CSV."""
