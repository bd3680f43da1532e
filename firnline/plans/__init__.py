"""Job entry points. Each takes a SparkSession, a data directory and keyword options, and returns a DataFrame.

Jobs that write data accept an `output` directory. If it is omitted, they do a trial run in shared scratch space.
Each `<name>_sql` module holds the DuckDB reference queries that the tests compare with the jobs in `<name>`.
"""
