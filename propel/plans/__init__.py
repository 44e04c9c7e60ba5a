"""End-to-end jobs over a folder of input tables.

Each public job takes ``(spark, source_dir)`` plus typed parameters whose
defaults are the standard June 2024 run, reads the tables it needs and returns
a lazy DataFrame (or, for publishing jobs, the published data read back).
SQL constants beside a job state the same result in plain SQL over views
named after the input tables; the test suite runs them in DuckDB.
"""
