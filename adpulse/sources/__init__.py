"""Readers and writers: topic records, the blacklist, result stores and JDBC."""
