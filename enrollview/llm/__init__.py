"""Operators that prepare text, pages and vectors for language-model training.

Every operator takes DataFrames and returns a DataFrame; the work is done by
Spark tasks over whole tables. Python workers import this package, so on a
cluster it must be installed there or shipped with ``--py-files``.
"""
