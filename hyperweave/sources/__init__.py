"""Readers and writers: Parquet tables, XML elements, property-graph CSV."""
