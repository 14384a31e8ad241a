"""Batch jobs.

A job takes a session and the folder of an experiment (see `ionloom.sources.experiment`) and
returns its result as a DataFrame. Jobs that store tables also take `output_dir`; without it they
write to a scratch folder that lasts as long as the application.

Each `*_sql` module states the results of its neighbour in plain DuckDB SQL, for the tests.
"""
