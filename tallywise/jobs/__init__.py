"""End-to-end analysis jobs, from raw tables to results.

A job is a function `job(spark, source, **options)` that returns its main result. `source` is
anything that `sources.readers.read_table` accepts. Jobs that produce exports or additional reports
write them to an `output` directory.
"""
