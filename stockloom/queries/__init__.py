"""Built-in queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries write any intermediate tables or exports to a new directory under
``spark.checkpoint.dir``; use the jobs in ``stockloom.plans`` to choose the output location.

A query's ``<QUERY_NAME>_SQL`` constant holds a straightforward reference implementation in DuckDB
SQL. The library never runs it; the tests compare the two results.
"""
