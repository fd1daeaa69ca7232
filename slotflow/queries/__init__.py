"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory holds the datasets defined in `slotflow.sources.datasets`. A query that builds
tables writes them to its own scratch warehouse and reads its result back from there.

Where a result can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to the query holds the
DuckDB equivalent. The tests compare the query against this simple, unoptimized reference.
"""
