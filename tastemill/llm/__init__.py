"""Text corpus preparation for language model training: extract, filter, deduplicate, redact, encode, pack.

Every operator takes and returns DataFrames. :mod:`tastemill.llm.jobs` applies each to a data directory.
Nothing else in the library depends on this package.
"""
