"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames with parameters for
its column names and thresholds, and one ready-made query of
``(spark, tables_dir)`` over the tables ``documents``, ``labels``, ``benchmark``
or ``pages``.
"""
