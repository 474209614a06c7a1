"""Job definitions. Most take a SparkSession and a table source, and return a DataFrame.

Jobs that can be expressed in plain SQL have a ``<JOB>_SQL`` constant holding a DuckDB reference
query, which the tests compare against the job's output.
"""
