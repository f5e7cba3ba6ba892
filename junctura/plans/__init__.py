"""Named queries over a directory of Parquet tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame; additional
parameters have defaults. Queries that write data use the session's shared checkpoint directory
and never modify their input.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the DuckDB
equivalent, over views named after the tables. The tests validate each query against this
reference SQL.
"""
