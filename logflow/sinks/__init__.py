"""Sinks for tables, text files and message queue topics."""
