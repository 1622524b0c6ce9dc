"""Readers and writers: tables in a folder, the example table, prepared shards."""
