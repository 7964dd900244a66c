"""Data sources and sinks: Parquet tables, delimited text and job output directories."""
