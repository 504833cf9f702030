"""Predefined queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Those that depend on the reporting period also take a ``window``. Queries expressible in plain SQL
have a reference definition in ``sql/<name>.sql``, which the tests compare their results against.
"""
