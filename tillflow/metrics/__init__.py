"""Server metrics: mapping raw samples to metric names, aggregation and alerting."""
