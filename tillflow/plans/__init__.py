"""Built-in queries over a directory of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that wires sources, operators and sinks together
with the project's default settings. Queries that write output do so under ``spark.checkpoint.dir``, then
read it back and return it.
"""
