"""Writers: lossless delimited text, Parquet, ORC and catalog tables."""
