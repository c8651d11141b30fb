"""Built-in order queries and their reference SQL."""
