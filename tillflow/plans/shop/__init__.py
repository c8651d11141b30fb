"""Predefined shop event queries and their reference SQL."""
