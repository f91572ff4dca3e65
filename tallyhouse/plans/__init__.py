"""Job entry points. Each takes a SparkSession and a raw table directory and returns a DataFrame.

The input directory is never modified. Jobs write to a working copy under the session's checkpoint
directory, so they are all safe to run on production data. For a persistent warehouse, use the CLI
or pass a `Warehouse` to the underlying functions.
"""
