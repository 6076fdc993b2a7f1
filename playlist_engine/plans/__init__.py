"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by jobs: functions that take
`(spark, data_dir)` and apply them to the input tables. A `JOB.sql` file next to the module holds
the equivalent DuckDB query, and the tests compare the two results.
"""
