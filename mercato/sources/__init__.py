"""Readers and writers: extracts, topic records, lake tables, JDBC."""
