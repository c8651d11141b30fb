"""Predefined risk queries and their reference SQL."""
