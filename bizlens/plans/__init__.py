"""Business questions, one module per area.

Each job takes ``(spark, data, **parameters)``, where ``data`` is a folder of
Parquet tables or a mapping of table name to DataFrame, and returns a lazy
DataFrame. Where a job's result can be stated in plain SQL, the module keeps
that SQL beside it as a ``*_SQL`` constant (written for DuckDB over views
named like the tables); the test suite checks the two agree.
"""
