"""Readers and writers for text folders, SequenceFiles and Parquet tables."""
