"""Structured Streaming jobs over incoming files of plays and served lists.

Each job stores its checkpoint and tables under one ``output`` folder, and returns its result table.
By default it processes the available files and stops; rerun it with the same folder to resume, or
pass a trigger interval as ``every``, such as "5 minutes", to keep it running. ``files_per_batch`` limits
the micro-batch size. The ``sql`` folder holds the reference DuckDB queries used by the tests.
"""
