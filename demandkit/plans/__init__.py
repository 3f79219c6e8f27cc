"""Runnable jobs: each reads the tables from a folder, composes operators
with the experiment's parameters, and returns a DataFrame (writing staged
tables where the job's purpose is to produce them).

Jobs take ``(spark, data_dir)`` plus keyword parameters whose defaults are
the standard experiment settings. Where a job's result can be stated in
plain SQL, the module keeps that statement next to the job as a constant
(DuckDB dialect, tables as views under their names); the tests run both and
compare.
"""
