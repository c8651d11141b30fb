"""Server log event assembly, parsing, indexing and analysis."""
