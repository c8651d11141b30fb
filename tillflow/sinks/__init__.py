"""Sinks that can safely handle a replayed batch."""
