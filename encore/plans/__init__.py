"""The jobs and reports.  Each module holds pure DataFrame functions, a
``*_job(spark, source_dir)`` wrapper that reads the source tables from a data
folder, and, where a query's result can be stated in SQL, a DuckDB reference
statement over the same source tables used by the tests."""
