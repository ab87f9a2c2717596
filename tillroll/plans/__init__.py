"""Batch jobs: each reads its tables from ``data_dir``, applies operators and returns a DataFrame.

Jobs that write tables take an ``output_dir``. If it is omitted, they write to a temporary directory that
exists for the lifetime of the Spark application. Each job module has a matching ``*_sql`` module with
reference queries in plain DuckDB SQL, which the tests compare the job results against.
"""
