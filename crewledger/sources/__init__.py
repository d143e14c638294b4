"""Readers and writers for database folders of Parquet tables and delimited spreadsheet exports."""
