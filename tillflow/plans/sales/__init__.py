"""Predefined sales queries and their reference SQL."""
