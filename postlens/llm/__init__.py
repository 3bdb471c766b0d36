"""Operators that prepare document corpora for training language models.

Each module holds one operator with a general interface, and a thin named query that applies it to a folder of
tables. Nothing else in the library depends on this subpackage.
"""
