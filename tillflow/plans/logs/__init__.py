"""Built-in log queries and their reference SQL."""
