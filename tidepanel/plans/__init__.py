"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables described in the README. Queries that write tables accept an
`output` directory as a third argument, defaulting to a new one in the shared checkpoint directory.
The `sql` directory has plain SQL reference queries, as an independent check on the Spark code.
"""
