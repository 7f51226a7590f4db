"""Readers and writers: parquet tables, raw text and JSON dumps, the XML posts
dump, message-topic streams and the relational usage table."""
