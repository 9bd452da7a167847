"""Readers and writers: tables, raw landing, feed fetch and parse, JDBC export."""
