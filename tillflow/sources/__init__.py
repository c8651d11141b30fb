"""Readers for tables, topics, archives and log files."""
