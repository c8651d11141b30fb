"""Built-in metrics queries and their reference SQL."""
