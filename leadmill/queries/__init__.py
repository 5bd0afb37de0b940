"""Ready-made queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that stand for a job with stored results run that job against a new store in the session's
scratch space. Use `leadmill.plans` and `leadmill.streaming` to keep the results somewhere else.

The `*_sql` modules state the same results in DuckDB SQL, as an independent check for the tests.
"""
