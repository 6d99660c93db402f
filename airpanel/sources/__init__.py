"""Typed scans of the raw feeds and Parquet/CSV/JSON sources and sinks."""
