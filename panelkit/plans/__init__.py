"""Batch jobs for the bank's panel data.

A job is a function `(spark, data_dir, ...)` that returns a DataFrame, and each module lists its jobs in `__all__`.
Jobs that also write tables or reports take an `out_dir`. Each module has a companion NAME_sql module with the
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
