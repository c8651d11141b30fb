"""Run streaming queries and persist state across micro-batches."""
