"""Parquet readers and writers for reviews, word lists and models, on any file system Spark supports."""
