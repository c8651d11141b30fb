"""Predefined sales reports and their reference SQL."""
