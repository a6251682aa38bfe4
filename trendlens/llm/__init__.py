"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and, where
it matters, ``lang`` and ``source``) or of web pages. Operators take DataFrames and return
one row per input row; ``*_job(spark, tables_dir)`` functions apply them to the tables of
a folder. Nothing else in the library depends on this package.
"""
