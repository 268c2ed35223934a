"""Readers: the raw parquet tables and the plain-text formats the jobs exchange."""
