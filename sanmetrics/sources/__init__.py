"""Readers and writers: landing directories, archives, Parquet tables, bulk files and databases."""
