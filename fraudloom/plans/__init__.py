"""Batch jobs and reports, grouped by subject area.

Each module defines DataFrame transformations, each paired with a query function that takes
`(spark, data_dir)` and applies it to the source tables in that directory. Queries that write
take an optional output directory and default to scratch space.
"""
