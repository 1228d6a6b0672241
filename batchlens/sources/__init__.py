"""Readers and writers: text files, ``(key,value)`` files, Parquet tables and updatable tables."""
