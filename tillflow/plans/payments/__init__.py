"""Predefined payment queries and their reference SQL."""
