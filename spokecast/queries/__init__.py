"""Ready-made queries: functions of a session and a folder of input tables.

A query that stores something takes a fresh workspace below the session's checkpoint folder. The
``*_sql`` module beside each query module states the same results in plain DuckDB SQL, which the
tests compare with.
"""
