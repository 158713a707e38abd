"""End-to-end jobs, grouped by domain.

Each module provides functions that take DataFrames, stores and parameters, plus
``(spark, data_dir)`` entry points that run a job on the tables in a data directory and write any
output to scratch folders. Where a job's result can be expressed in SQL, the domain's ``sql``
module defines a DuckDB reference query that the tests compare it against.
"""
