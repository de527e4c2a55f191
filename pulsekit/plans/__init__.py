"""Named jobs over the warehouse tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result.  Where a job's
result can be stated in SQL, a reference statement sits beside it as a
``*_SQL`` constant (DuckDB dialect, tables registered as views).
"""
