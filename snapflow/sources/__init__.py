"""Readers: JDBC databases, catalog tables, Parquet and lossless delimited text."""
