"""Readers and writers: declared schemas for every input table, JSON and Parquet sinks."""
