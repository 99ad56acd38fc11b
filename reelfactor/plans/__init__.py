"""Batch job entry points.

Each job takes ``(spark, data_dir, store_dir=None)`` and returns a DataFrame. It reads the input
tables in ``data_dir`` plus any earlier job output in ``store_dir``, and writes only to ``store_dir``.
If ``store_dir`` is omitted, it reads only the inputs and writes to a new scratch directory.
"""
