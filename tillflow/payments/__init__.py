"""Payments: decoding, merchant totals, retry deduplication and topic health."""
